"""Helpers for applying Python functions to text in Spark tasks, using size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roamledger.session import distribute_package

# Bytes of text a task processes at once. The derived word and hash arrays use tens of times as much memory.
SLICE_BYTES = 4 * 1024**2


def sanitize_text() -> Column:
    """Make the ``text`` column safe for Python: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def compute_num_partitions(
    docs: DataFrame, total_size: int, max_partition_size: int
) -> int:
    """Return the number of partitions needed to stay within ``max_partition_size``, with at least one per core."""
    return max(
        docs.sparkSession.sparkContext.defaultParallelism,
        -(-total_size // max_partition_size),
    )


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``SLICE_BYTES`` of ``text`` plus one document."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to arrays of texts and return each document's ``keep`` columns, then its ``result_ddl`` columns.

    A result column replaces a ``keep`` column of the same name.
    """
    distribute_package(docs.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_names = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    passthrough_cols = [
        col("`" + name.replace("`", "``") + "`").alias(f"kept_{index}")
        for index, name in enumerate(passthrough_names)
    ]
    input_df = docs.select(*passthrough_cols, sanitize_text())
    output_schema = StructType(input_df.schema.fields[:-1] + result_schema.fields)
    arrow_types = to_arrow_schema(result_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            results = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(
                    func(batch["text"]), arrow_types, strict=True
                )
            ]
            yield pa.record_batch(
                batch.columns[:-1] + results, names=output_schema.names
            )

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough_names, *result_schema.names
    )

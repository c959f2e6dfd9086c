"""Token IDs stored as Parquet list columns, laid out for reading selected documents or only their lengths.

``<path>/tokens`` has one file per shard and one row per document, sorted by ascending ``doc_id`` within and
across files: ``doc_id``, ``shard``, ``shard_start``, ``n_tokens`` and ``ids``. Row groups and pages have a
configured size, and each file's page index records min/max statistics for every page.
``<path>/shards`` stores each shard's start offset in the global token stream.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, least, lit
from pyspark.sql.types import StructType

from roamledger.llm.tasks import (
    compute_num_partitions,
    slice_batches,
    text_bytes,
    sanitize_text,
)
from roamledger.llm.tokenizing import TextEncoder
from roamledger.scaling import broadcast_if_few_keys
from roamledger.session import distribute_package

_TOKEN_COLUMNS = "shard int, shard_start long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class FileLayout:
    """Token storage settings. Use ``dictionary`` for natural text and ``delta`` when adjacent IDs are close."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_text_bytes: int = 32 * 1024**2
    row_group_bytes: int = 4 * 1024**2
    page_bytes: int = 256 * 1024
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return Spark Parquet writer options. V2 pages delta-encode integers unless they are dictionary-encoded."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: FileLayout = FileLayout(),
) -> None:
    """Tokenize every document, append ``end_id`` and write to ``path``, which must not already contain token files.

    Null or empty text is stored as just ``end_id``. Rows are sorted by ``doc_id`` (nulls first) and then by text,
    and duplicates are preserved. Other columns are ignored, and empty input produces files with no rows.
    Sorting happens before tokenization, so token IDs are written without a shuffle.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    options = layout.writer_options()
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path))
    num_shards = compute_num_partitions(docs, text_bytes(docs), layout.shard_text_bytes)
    texts_df = (
        docs.select("doc_id", "text")
        .repartitionByRange(num_shards, "doc_id")
        .select("doc_id", sanitize_text())
    )
    schema = StructType([texts_df.schema[0], *StructType.fromDDL(_TOKEN_COLUMNS)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for batch in slice_batches(batches):
            ids, offsets = encoder.value.encode(batch["text"], end_id)
            shard_ids = np.full(
                batch.num_rows, TaskContext.get().partitionId(), np.int32
            )
            columns = [
                batch[0],
                shard_ids,
                shard_offset + offsets[:-1],
                np.diff(offsets),
                pa.ListArray.from_arrays(offsets, ids),
            ]
            yield pa.record_batch(columns, names=schema.names)
            shard_offset += len(ids)

    tokens_df = texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode, schema
    )
    tokens_df.write.options(**options).parquet(f"{path}/tokens")

    shard_sizes_df = (
        spark.read.parquet(f"{path}/tokens")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start_offset = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_sizes_df.withColumn("first_token", start_offset).write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    Filtering on ``doc_id`` skips row groups and pages, and pruning the ``ids`` column avoids almost all I/O.
    """
    shards_df = broadcast_if_few_keys(spark.read.parquet(f"{path}/shards"))
    tokens_df = spark.read.parquet(f"{path}/tokens").join(shards_df, "shard")
    return tokens_df.selectExpr(
        "doc_id", "first_token + shard_start AS start", "n_tokens", "ids"
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens at global offsets ``[start, end)`` as ``doc_id``, ``start`` and ``ids`` per document.

    Token counts identify the overlapping documents, so only the pages containing them are read.
    """
    overlapping_df = read_token_files(spark, path).filter(
        f"greatest(start, {start}) < least(start + n_tokens, {end})"
    )
    min_doc_id, max_doc_id = overlapping_df.agg(
        F.min("doc_id"), F.max("doc_id")
    ).first()
    slice_offset = greatest(start - col("start"), lit(0))
    slice_length = least(end - col("start"), col("n_tokens")) - slice_offset
    return overlapping_df.filter(
        col("doc_id").between(min_doc_id, max_doc_id) | isnull("doc_id")
    ).select(
        "doc_id",
        (col("start") + slice_offset).alias("start"),
        F.slice("ids", slice_offset + 1, slice_length).alias("ids"),
    )

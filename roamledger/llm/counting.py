"""Corpus-wide counts of hashed n-grams, stored in hash-partitioned tables and joined back to the texts.

One row per n-gram would make every shuffle several times larger than the corpus. Instead, each row is a *cell*:
the sorted, delta-encoded keys for one document block and one hash bucket. Counts are pre-aggregated within each
block, so even a key that appears in every document takes only one entry per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roamledger.llm.tasks import (
    SLICE_BYTES,
    compute_num_partitions,
    text_bytes,
    sanitize_text,
)
from roamledger.session import distribute_package

_KEYS_PER_BUCKET = 2_000_000
_GROUPS_PER_TASK = 4
_BYTES_PER_WORD = 6

# Extra bits beyond what the key count requires, so that only about one key in a million has a hash collision.
_SPARE_BITS = 20
_MIN_KEY_BITS = 48


@dataclass(frozen=True)
class Blocks:
    """Documents (``doc_id``, ``text``) partitioned by ``block`` id, with about ``SLICE_BYTES`` of text per block."""

    rows: DataFrame
    text_bytes: int
    tasks: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Blocks":
        """Hash-partition documents by id and text, so that block assignment is deterministic across task retries."""
        distribute_package(docs.sparkSession)
        size = text_bytes(docs)
        tasks = compute_num_partitions(docs, size, SLICE_BYTES * _GROUPS_PER_TASK)
        block = pmod(xxhash64("doc_id", "text"), lit(tasks * _GROUPS_PER_TASK))
        return cls(
            docs.select("doc_id", sanitize_text(), block.alias("block")).repartition(
                tasks, "block"
            ),
            size,
            tasks,
        )


@dataclass(frozen=True)
class KeySpace:
    """A key space split into equal-width buckets. Each key is the leading ``bits`` bits of a hash."""

    bits: int
    tasks: int

    @classmethod
    def for_corpus(cls, blocks: Blocks, keys_per_word: int) -> "KeySpace":
        estimated_keys = keys_per_word * blocks.text_bytes // _BYTES_PER_WORD
        bits = min(63, max(_MIN_KEY_BITS, estimated_keys.bit_length() + _SPARE_BITS))
        return cls(
            bits,
            compute_num_partitions(
                blocks.rows, estimated_keys, _KEYS_PER_BUCKET * _GROUPS_PER_TASK
            ),
        )

    @property
    def bucket_width(self) -> int:
        return -(-(2**self.bits) // (self.tasks * _GROUPS_PER_TASK))


def _pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, splitting them into byte planes first to improve the compression ratio."""
    byte_width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = (
        values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    )
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        value_bytes[:, byte_idx] = plane
    return value_bytes.view("<i8").ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=0))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed))


def _unpack_column(
    column: pa.ChunkedArray, unpack_fn: Callable[[bytes], np.ndarray]
) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *map(unpack_fn, column.to_pylist())])


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def explode_keys(
    blocks: Blocks,
    key_space: KeySpace,
    hash_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Apply ``hash_fn`` to each block's texts and return the cells (``bucket``, ``block``, ``keys``, ``counts``).

    ``hash_fn`` must return distinct 64-bit hashes in ascending order, along with their counts.
    """
    ddl = "bucket long, block long, keys binary, counts binary"
    schema = _ddl_to_arrow_schema(ddl)

    def explode_block(block: pa.Table) -> pa.Table:
        hashes, counts = hash_fn(block["text"].combine_chunks())
        buckets, keys = np.divmod(
            (hashes >> np.uint64(64 - key_space.bits)).view(np.int64),
            key_space.bucket_width,
        )
        offsets = [*np.flatnonzero(np.diff(buckets, prepend=-1)), len(keys)]
        block_id = block["block"][0].as_py()
        cells = [
            (buckets[a], block_id, _pack_sorted(keys[a:b]), _pack(counts[a:b]))
            for a, b in pairwise(offsets)
        ]
        return _to_arrow_table(cells, schema)

    return (
        blocks.rows.groupBy("block")
        .applyInArrow(explode_block, ddl)
        .repartition(key_space.tasks, "bucket")
    )


def build_count_table(cells: DataFrame, min_count: int = 1) -> DataFrame:
    """Aggregate cells into one row of ``keys`` and ``counts`` per ``bucket``, dropping totals below ``min_count``."""
    ddl = "bucket long, keys binary, counts binary"
    schema = _ddl_to_arrow_schema(ddl)

    def sum_counts(bucket: pa.Table) -> pa.Table:
        keys = _unpack_column(bucket["keys"], _unpack_sorted)
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        totals = np.add.reduceat(
            _unpack_column(bucket["counts"], _unpack)[order], starts
        )
        mask = totals >= min_count
        return _to_arrow_table(
            [
                (
                    bucket["bucket"][0].as_py(),
                    _pack_sorted(keys[starts[mask]]),
                    _pack(totals[mask]),
                )
            ],
            schema,
        )

    return cells.groupBy("bucket").applyInArrow(sum_counts, ddl)


def join_counts(
    blocks: Blocks,
    key_space: KeySpace,
    cells: DataFrame,
    count_table: DataFrame,
    compute_fn: Callable[[pa.Array, np.ndarray], Sequence],
    output_ddl: str,
) -> DataFrame:
    """Join ``cells`` to ``count_table`` and return each document's ``doc_id`` and computed ``output_ddl`` columns.

    ``compute_fn`` receives a block's texts and the count for each of the block's exploded hashes, in their
    original order. Hashes missing from ``count_table`` have a count of 0.
    """
    lookup_ddl = "block long, bucket long, counts binary"
    lookup_schema = _ddl_to_arrow_schema(lookup_ddl)
    output_schema = StructType(
        [blocks.rows.schema["doc_id"], *StructType.fromDDL(output_ddl)]
    )
    arrow_types = _ddl_to_arrow_schema(output_ddl).types

    def look_up_counts(bucket_cells: pa.Table, bucket_counts: pa.Table) -> pa.Table:
        keys = np.append(
            _unpack_column(bucket_counts["keys"], _unpack_sorted),
            key_space.bucket_width,
        )
        counts = np.append(_unpack_column(bucket_counts["counts"], _unpack), 0)
        rows = []
        for cell in bucket_cells.select(["block", "bucket", "keys"]).to_pylist():
            lookup_keys = _unpack_sorted(cell["keys"])
            indices = np.searchsorted(keys, lookup_keys)
            rows.append(
                (
                    cell["block"],
                    cell["bucket"],
                    _pack(counts[indices] * (keys[indices] == lookup_keys)),
                )
            )
        return _to_arrow_table(rows, lookup_schema)

    def compute_block_output(block: pa.Table, counts: pa.Table) -> pa.Table:
        cols = compute_fn(
            block["text"].combine_chunks(),
            _unpack_column(counts.sort_by("bucket")["counts"], _unpack),
        )
        arrays = [
            pa.array(values, dtype)
            for values, dtype in zip(cols, arrow_types, strict=True)
        ]
        return pa.table([block["doc_id"], *arrays], names=output_schema.names)

    counts_by_bucket = count_table.repartition(key_space.tasks, "bucket").groupBy(
        "bucket"
    )
    joined = (
        cells.groupBy("bucket")
        .cogroup(counts_by_bucket)
        .applyInArrow(look_up_counts, lookup_ddl)
    )
    counts_by_block = joined.repartition(blocks.tasks, "block").groupBy("block")
    return (
        blocks.rows.groupBy("block")
        .cogroup(counts_by_block)
        .applyInArrow(compute_block_output, output_schema)
    )

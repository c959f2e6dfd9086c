"""Bin packing of documents into training sequences, using large-item matching and best fit.

Pieces of equal length are interchangeable, so the packing is planned on a length histogram, whose size depends
on the capacity rather than the corpus. Each piece is then assigned to a bin by its rank among pieces of the same
length. The result is a single global packing, with no space wasted at partition boundaries.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from roamledger.llm.tasks import slice_batches, sanitize_text
from roamledger.llm.tokenizing import TextEncoder
from roamledger.llm.words import lengths_to_offsets
from roamledger.scaling import broadcast_if_few_keys
from roamledger.session import materialized, distribute_package

_PIECE_COLUMNS = "piece int, start long, length long, ids binary"
_PLACEMENT_COLUMNS = "length long, first_rank long, first_bin long, bins long, per_bin long, first_offset long"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into ``capacity``-token pieces; only piece 0 can be shorter.

    Returns ``doc_id``, ``piece``, ``start`` (the offset in the document), ``length`` and ``ids`` as little-endian
    32-bit integers. A null or empty text yields one piece containing only ``end_id``. Duplicate rows yield duplicate
    pieces, other columns are ignored, and empty input returns no rows.
    """
    distribute_package(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))
    texts = docs.select("doc_id", sanitize_text())
    schema = StructType([texts.schema[0], *StructType.fromDDL(_PIECE_COLUMNS)])

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids, text_offsets = encoder.value.encode(batch["text"], end_id)
            token_counts = np.diff(text_offsets)
            piece_counts = -(-token_counts // capacity)
            text_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_indices = (
                np.arange(len(text_indices))
                - lengths_to_offsets(piece_counts)[text_indices]
            )
            ends = (
                token_counts[text_indices]
                - (piece_counts[text_indices] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            byte_offsets = (4 * lengths_to_offsets(ends - starts)).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(token_ids.astype("<u4")),
            ]
            packed_ids = pa.Array.from_buffers(pa.binary(), len(text_indices), buffers)
            columns = [
                batch[0].take(text_indices),
                piece_indices.astype(np.int32),
                starts,
                ends - starts,
                packed_ids,
            ]
            yield pa.record_batch(columns, names=schema.names)

    return texts.mapInArrow(tokenize_and_split, schema)


class Placement(NamedTuple):
    """Assignment of equal-length pieces to consecutive bins, ``per_bin`` in each, starting at ``first_rank``."""

    length: int
    first_rank: int
    first_bin: int
    bins: int
    per_bin: int
    first_offset: int


class _BinRange(NamedTuple):
    """Consecutive bins that each have ``gap`` tokens of remaining capacity."""

    gap: int
    first: int
    bins: int


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.histogram = histogram
        self.capacity = capacity
        self.left = Counter(histogram)
        self.placements: list[Placement] = []
        self.runs: list[_BinRange] = []
        self.opened = 0

    def _open(self, n_bins: int) -> _BinRange:
        self.opened += n_bins
        return _BinRange(self.capacity, self.opened - n_bins, n_bins)

    def _put(self, bin_range: _BinRange, length: int, per_bin: int = 1) -> _BinRange:
        first_rank = self.histogram[length] - self.left[length]
        self.placements.append(
            Placement(
                length,
                first_rank,
                bin_range.first,
                bin_range.bins,
                per_bin,
                self.capacity - bin_range.gap,
            )
        )
        self.left[length] -= bin_range.bins * per_bin
        return bin_range._replace(gap=bin_range.gap - length * per_bin)

    def match(self, length: int) -> None:
        """Place each large piece of this length in a new bin, paired with the longest large piece that also fits."""
        while self.left[length]:
            candidate_lengths = range(
                min(length, self.capacity - length), self.capacity // 3, -1
            )
            paired_length = next(
                (
                    other
                    for other in candidate_lengths
                    if self.left[other] > (other == length)
                ),
                None,
            )
            if paired_length is None:
                bin_range = self._put(self._open(self.left[length]), length)
            else:
                n_pairs = (
                    self.left[length] // 2
                    if paired_length == length
                    else min(self.left[length], self.left[paired_length])
                )
                bin_range = self._put(
                    self._put(self._open(n_pairs), length), paired_length
                )
            insort(self.runs, bin_range)

    def best_fit(self, length: int) -> None:
        """Place each small piece of this length in the fullest bin that fits it, opening a new bin if none does."""
        while remaining := self.left[length]:
            best_index = bisect_left(self.runs, (length,))
            if best_index < len(self.runs):
                bin_range = self.runs.pop(best_index)
            else:
                bin_range = self._open(max(1, remaining // (self.capacity // length)))
            per_bin = min(bin_range.gap // length, remaining)
            n_bins = min(bin_range.bins, remaining // per_bin)
            if n_bins < bin_range.bins:
                insort(
                    self.runs,
                    _BinRange(
                        bin_range.gap, bin_range.first + n_bins, bin_range.bins - n_bins
                    ),
                )
            insort(
                self.runs, self._put(bin_range._replace(bins=n_bins), length, per_bin)
            )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack a length histogram, longest first: pair pieces above a third of ``capacity``, then best-fit the rest."""
    packer = _Packer(histogram, capacity)
    for length in sorted(histogram, reverse=True):
        if length > capacity // 3:
            packer.match(length)
        else:
            packer.best_fit(length)
    return packer.placements


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which must have ``doc_id``, ``piece`` and ``length`` columns.

    Existing ``sequence_id`` and ``offset`` columns are overwritten; all others pass through. Pieces of equal length
    are ordered by ``doc_id`` and ``piece``, and duplicate rows are placed separately. Raises ``ValueError`` if a
    length is null or outside 1 to ``capacity``. Ranking salts each length into as many buckets as there are shuffle
    partitions, to avoid skew on common lengths such as the capacity itself.
    """
    spark = pieces.sparkSession
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted_df = materialized(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            when(col("length").between(1, capacity), col("length").cast("long")).alias(
                "length"
            ),
            pmod(xxhash64("doc_id", "piece"), lit(n_buckets)).alias("lane"),
        )
    )
    bucket_counts = salted_df.groupBy("length", "lane").count()
    histogram = dict(bucket_counts.groupBy("length").sum("count").collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = plan_bins(histogram, capacity)
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan_df = spark.createDataFrame(
        pa.table(list(columns), names=Placement._fields), _PLACEMENT_COLUMNS
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = bucket_counts.select(
        "length", "lane", preceding_count.alias("lane_start")
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked_df = salted_df.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", col("lane_start") + rank_in_bucket
    )
    return (
        ranked_df.join(broadcast_if_few_keys(plan_df, len(placements)), "length")
        .filter("rank >= first_rank AND rank < first_rank + bins * per_bin")
        .selectExpr(
            "row.*",
            "first_bin + (rank - first_rank) DIV per_bin AS sequence_id",
            "first_offset + (rank - first_rank) % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ordered ``doc_ids`` and ``lengths`` and its concatenated ``ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )

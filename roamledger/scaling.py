"""Scalability helpers: skew-tolerant joins, size-checked broadcasts and repartitioning for parallelism."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    xxhash64,
)

from roamledger.session import save_with_metrics

# Broadcast thresholds: source file size in bytes, and row count for short keys.
_BROADCAST_BYTES = 4 * 1024**2
_BROADCAST_KEYS = 200_000

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_FILTER_WORDS = _BROADCAST_BYTES // 8

# Input size per core at which repartitioning is unnecessary, and the minimum input size per task.
_BYTES_PER_CORE = 32 * 1024**2
_LEAST_BYTES_PER_TASK = 64 * 1024


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup_df``, which has few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if both inputs come directly from a
    shuffle. A plain join to an aggregate on the same keys reuses the aggregate's partitioning and silently
    loses that optimization. Null-safe keys are hashed differently, so both inputs are always shuffled for the
    join itself, unless ``lookup_df`` turns out small enough to broadcast.
    """
    key_aliases = {key: f"answer_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def join_on_nullable_key(
    rows: DataFrame, lookup_df: DataFrame, key: str, row_key: str
) -> DataFrame:
    """Left join like ``skew_join``, but on a frequently null ``key`` whose nulls never match.

    Rows with a null key are partitioned by ``row_key`` instead, to avoid skewing a single task.
    """
    keyed_df = rows.withColumn("place", coalesce(key, row_key))
    target_df = lookup_df.withColumnRenamed(key, "target")
    return keyed_df.join(
        target_df, expr(f"place <=> target AND `{key}` IS NOT NULL"), "left"
    ).drop("place", "target")


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources that ``rows`` reads. Spark reports a huge value for an unknown size."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the source files are within the size threshold; otherwise return ``rows`` unchanged."""
    return (
        broadcast(rows) if _estimate_size_in_bytes(rows) <= _BROADCAST_BYTES else rows
    )


def broadcast_if_few_keys(keys: DataFrame, key_count: int | None = None) -> DataFrame:
    """Broadcast short keys if ``key_count`` (computed if omitted) is small; otherwise deduplicate for a shuffle join.

    An explicit hint avoids shuffling the other side. AQE would shuffle it before switching to a broadcast join.
    """
    key_count = keys.count() if key_count is None else key_count
    return broadcast(keys) if key_count <= _BROADCAST_KEYS else keys.distinct()


def broadcast_if_bounded(rows: DataFrame, most_rows: int | None) -> DataFrame:
    """Broadcast a narrow DataFrame if ``most_rows``, an upper bound on its row count, is known and small."""
    return (
        broadcast(rows)
        if most_rows is not None and most_rows <= _BROADCAST_KEYS
        else rows
    )


def with_bloom_filter_flag(
    rows: DataFrame, keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking every row that may match ``keys``, without shuffling ``rows``.

    The keys are broadcast as a Bloom filter of bounded size. False positives are rare up to a few million keys;
    with tens of millions, most rows are flagged. Matching is null-safe.
    """
    key_sql = ", ".join(f"`{name}`" for name in keys.columns)
    word_index = f"pmod(xxhash64({key_sql}), {_FILTER_WORDS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, hash({key_sql}, {seed}) & 63)" for seed in range(3)
    )
    typed_keys = keys.select(
        *(
            col(name).try_cast(rows.schema[name].dataType).alias(name)
            for name in keys.columns
        )
    )
    bloom_df = typed_keys.groupBy(expr(f"{word_index} AS filter_word")).agg(
        expr(f"bit_or({bit_mask}) AS filter_bits")
    )
    return (
        rows.join(broadcast(bloom_df), expr(f"{word_index} = filter_word"), "left")
        .withColumn(flag_col, expr(f"(({bit_mask}) & ~coalesce(filter_bits, 0L)) = 0"))
        .drop(*bloom_df.columns)
    )


class SplitResult(NamedTuple):
    """Rows that match a set of keys (``named``) and rows that do not (``others``)."""

    named: DataFrame
    others: DataFrame


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key_count: int | None = None
) -> SplitResult:
    """Split ``rows`` into matched and unmatched rows with a null-safe join to the short ``keys``.

    If there are too many keys to broadcast, only Bloom filter candidates are shuffled and joined. The remaining rows
    are only scanned, which also preserves their order; without it they would take twice the storage when written.
    If ``key_count`` is omitted, the keys are counted and checkpointed to avoid recomputing them on each use.
    """
    if key_count is None:
        keys, key_count = save_with_metrics(keys)
    if key_count <= _BROADCAST_KEYS:
        return SplitResult(
            *(
                skew_join(rows, broadcast(keys), keys.columns, how)
                for how in ("left_semi", "left_anti")
            )
        )
    flagged_df = with_bloom_filter_flag(rows, keys, "is_candidate")
    joined_df = skew_join(
        flagged_df.filter("is_candidate"),
        keys.distinct().withColumn("is_named", lit(True)),
        keys.columns,
    )
    unmatched_df = flagged_df.filter("NOT is_candidate").union(
        joined_df.filter("is_named IS NULL").drop("is_named")
    )
    return SplitResult(
        joined_df.filter("is_named").drop("is_candidate", "is_named"),
        unmatched_df.drop("is_candidate"),
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across more cores before expensive parsing. Large inputs already have enough splits."""
    size_bytes = _estimate_size_in_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _LEAST_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _BYTES_PER_CORE
        else rows
    )


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but expensive rows with an explicit partition count, as AQE would coalesce them into one."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *keys)


def hash_sample(rows: DataFrame, sample_size: int, *columns: str) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest hash of ``columns``.

    Rows are prefiltered by hash, since every task would otherwise send ``sample_size`` rows to a single task.
    """
    fraction = min(1.0, (2 * sample_size + 100) / max(rows.count(), 1))
    row_hash = xxhash64(*columns)
    return (
        rows.filter(row_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(row_hash)
        .limit(sample_size)
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing predicate pushdown from inlining and re-evaluating it in later filters."""
    return rows.select("*", explode(array(value)).alias(name))

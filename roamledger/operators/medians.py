"""Exact weighted medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx

from roamledger.scaling import broadcast_if_small, skew_join
from roamledger.session import materialized

# Maximum number of rows per group to sort in a single task.
ROWS_PER_TASK = 200_000

_BUCKET_BITS = 6
_NUM_BUCKETS = 2**_BUCKET_BITS


def _find_median_range(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's first range whose cumulative ``weight`` reaches half the total. Ranges must be disjoint."""
    running_window = Window.partitionBy(*keys).orderBy("low")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        ranges.withColumns(
            {
                "so_far": F.sum("weight").over(running_window),
                "total": F.sum("weight").over(full_window),
            }
        )
        .filter("2 * so_far >= total")
        .groupBy(*keys)
        .agg(
            F.min("low").alias("low"),
            F.min("high").alias("high"),
            F.max("total").alias("total_weight"),
        )
    )


def _bucketize(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bucket values by binary search over ``cuts`` and return each bucket's range and total weight.

    A value equal to a boundary gets its own bucket, so groups dominated by duplicate values still shrink.
    """
    points = points.withColumn("cuts_below", lit(0))
    for step in (2**bit for bit in reversed(range(_BUCKET_BITS))):
        next_index_sql = (
            f"cuts_below + IF(cuts[cuts_below + {step - 1}] < value, {step}, 0)"
        )
        points = points.withColumn("cuts_below", expr(next_index_sql))
    return points.groupBy(
        *keys, "cuts_below", expr("get(cuts, cuts_below) = value")
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("weight").alias("weight"),
    )


def _compute_for_skewed_groups(df: DataFrame) -> DataFrame:
    """Materialize a table with one row per skewed group. These are few, so broadcasting avoids shuffling the points."""
    return broadcast_if_small(materialized(df))


def _clamp_to_median_bucket(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Clamp values to the bounds of the bucket containing the median, then sum the weights of equal values."""
    quantiles = [i / _NUM_BUCKETS for i in range(1, _NUM_BUCKETS)]
    boundaries = _compute_for_skewed_groups(
        points.groupBy(*keys).agg(percentile_approx("value", quantiles).alias("cuts"))
    )
    median_buckets = _compute_for_skewed_groups(
        _find_median_range(_bucketize(skew_join(points, boundaries, keys), keys), keys)
    )
    return (
        skew_join(points, median_buckets, keys)
        .groupBy(*keys, expr("least(greatest(value, low), high)").alias("value"))
        .agg(F.sum("weight").alias("weight"))
    )


def weighted_median(
    points: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each group's exact weighted ``median`` and ``total_weight``.

    The median is the smallest ``value`` whose cumulative ``weight`` reaches half the total, so clamping values
    towards it does not change it. While a group is too large to sort in one task, it is bucketed at approximate
    quantiles and clamped to the median's bucket, which is found from exact weights. Each pass shrinks the group
    by a factor of about 64. ``points`` is scanned more than once and should be cheap to read.
    """
    if rows_per_task < 2 * _NUM_BUCKETS:
        raise ValueError(f"rows_per_task must be at least {2 * _NUM_BUCKETS}")
    points = points.select(*keys, "value", "weight")
    sortable_points = points.limit(0)
    while True:
        skewed_keys = _compute_for_skewed_groups(
            points.groupBy(*keys)
            .count()
            .filter(col("count") > rows_per_task)
            .drop("count")
        )
        if skewed_keys.isEmpty():
            break
        sortable_points = sortable_points.union(
            skew_join(points, skewed_keys, keys, "left_anti")
        )
        points = materialized(
            _clamp_to_median_bucket(
                skew_join(points, skewed_keys, keys, "left_semi"), keys
            )
        )
    single_value_ranges = sortable_points.union(points).selectExpr(
        *keys, "value AS low", "value AS high", "weight"
    )
    return _find_median_range(single_value_ranges, keys).selectExpr(
        *keys, "low AS median", "total_weight"
    )

"""Skew-resistant running sums, running maxima and previous-row lookups over time."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lag, max_by, struct

from roamledger.functions.months import MICROS_PER_DAY, utc_date
from roamledger.scaling import skew_join


def compute_running_aggregate(
    events: DataFrame, keys: Sequence[str], aggregate: Literal["max", "sum"]
) -> DataFrame:
    """Compute the running sum or maximum of ``value`` per key, ordered by ``instant`` (in microseconds).

    Returns one row per key and instant: ``before`` excludes the current instant and ``so_far`` includes it.
    A window partitioned only by key would sort a hot key in a single task. Instead, one window is
    partitioned by key and day, and a second, over daily aggregates, carries prior days forward.
    """
    agg_expr = F.max("value") if aggregate == "max" else F.sum("value")

    def combine_with_prior_days(intraday_col: str) -> Column:
        if aggregate == "max":
            return greatest(intraday_col, "earlier_days").alias(intraday_col)
        return coalesce(
            col(intraday_col) + col("earlier_days"), intraday_col, "earlier_days"
        ).alias(intraday_col)

    instant_aggs = (
        events.groupBy(*keys, "instant")
        .agg(agg_expr.alias("value"))
        .withColumn("day", expr(f"instant DIV {MICROS_PER_DAY}"))
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_aggs = instant_aggs.groupBy(*keys, "day").agg(agg_expr.alias("value"))
    prior_day_aggs = daily_aggs.select(
        *keys, "day", agg_expr.over(prior_days_window).alias("earlier_days")
    )

    intraday_window = Window.partitionBy(*keys, "day").orderBy("instant")
    intraday_aggs = instant_aggs.withColumns(
        {
            "before": agg_expr.over(
                intraday_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "so_far": agg_expr.over(intraday_window),
        }
    )
    return skew_join(intraday_aggs, prior_day_aggs, [*keys, "day"]).select(
        *keys,
        "instant",
        combine_with_prior_days("before"),
        combine_with_prior_days("so_far"),
    )


def with_preceding_row(
    df: DataFrame, keys: Sequence[str], timestamp_col: str, tie_breaker: str
) -> DataFrame:
    """Add the previous row per key, ordered by ``timestamp_col`` and ``tie_breaker``, as the ``preceding`` struct.

    It is null for a key's first row. As in ``compute_running_aggregate``, one window runs within each day
    and another over the last row of each day.
    """
    dated_rows = df.withColumns(
        {"row": struct(*df.columns), "day": utc_date(col(timestamp_col))}
    )
    daily_last_rows = dated_rows.groupBy(*keys, "day").agg(
        max_by("row", struct(timestamp_col, tie_breaker)).alias("row")
    )
    daily_window = Window.partitionBy(*keys).orderBy("day")
    prior_day_rows = daily_last_rows.select(
        *keys, "day", lag("row").over(daily_window).alias("carried")
    )
    intraday_lag = lag("row").over(
        Window.partitionBy(*keys, "day").orderBy(timestamp_col, tie_breaker)
    )
    return skew_join(
        dated_rows.withColumn("in_day", intraday_lag), prior_day_rows, [*keys, "day"]
    ).select(*df.columns, coalesce("in_day", "carried").alias("preceding"))

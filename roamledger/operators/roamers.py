"""Distinct subscriber counts and permanent roamer detection over stored usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    size,
    sort_array,
)

from roamledger.functions.ids import subscriber
from roamledger.operators.monthly import by_month
from roamledger.scaling import skew_join

# Sketches have 2**15 registers, for a standard error of 0.6 percent.
_HLL_LG_CONFIG_K = 15


def join_subscriber_usage(links: DataFrame, monthly: DataFrame) -> DataFrame:
    """Join links that have a valid ``imsi`` to their monthly usage rows, with dates truncated to the month."""
    valid_links = links.select(
        "monthly_uuid", subscriber(col("imsi")).alias("imsi")
    ).dropna()
    return skew_join(valid_links, by_month(monthly), ["monthly_uuid"], "inner")


def _collect_active_months(subscriber_usage: DataFrame, group_col: str) -> DataFrame:
    """Collect sorted distinct ``months`` per subscriber and ``group_col``; the date range bounds the array size."""
    return subscriber_usage.groupBy("imsi", group_col).agg(
        sort_array(collect_set("usage_month")).alias("months")
    )


def count_roamers_per_contract(links: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return exact counts of distinct and first-time subscribers per contract and month."""
    subscriber_usage = join_subscriber_usage(
        links, monthly.filter("contract_uuid IS NOT NULL")
    )
    return (
        _collect_active_months(subscriber_usage, "contract_uuid")
        .selectExpr("contract_uuid", "posexplode(months) AS (visit_no, usage_month)")
        .groupBy("contract_uuid", "usage_month")
        .agg(count("*").alias("roamers"), expr("count_if(visit_no = 0) AS new_roamers"))
    )


def find_permanent_roamers(
    links: DataFrame, monthly: DataFrame, min_months: int
) -> DataFrame:
    """Find each run of at least ``min_months`` consecutive months that a subscriber spends on one visited network."""
    # Gaps and islands: a month minus its array index is constant within a run of consecutive months.
    return (
        _collect_active_months(
            join_subscriber_usage(links, monthly.filter("vpmn != ''")), "vpmn"
        )
        .filter(size("months") >= min_months)
        .selectExpr("imsi", "vpmn", "posexplode(months) AS (visit_no, usage_month)")
        .groupBy(
            "imsi", "vpmn", expr("add_months(usage_month, -visit_no)").alias("run")
        )
        .agg(
            F.min("usage_month").alias("first_month"),
            F.max("usage_month").alias("last_month"),
            count("*").cast("int").alias("month_count"),
        )
        .filter(col("month_count") >= min_months)
        .drop("run")
    )


def build_monthly_sketches(links: DataFrame, monthly: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of subscribers per home network and month."""
    sketch = hll_sketch_agg("imsi", _HLL_LG_CONFIG_K)
    return (
        join_subscriber_usage(links, monthly)
        .groupBy("hpmn", "usage_month")
        .agg(sketch.alias("sketch"))
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. A self-union leaves only the
    # registers, so the estimate is deterministic for a given set of subscribers.
    return hll_sketch_estimate(hll_union(sketch, sketch)).alias("roamers")


def estimate_roamers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct subscribers per home network by merging sketches from ``build_monthly_sketches``."""
    return sketches.groupBy("hpmn").agg(_estimate_cardinality(hll_union_agg("sketch")))


def estimate_by_month_and_overall(sketches: DataFrame) -> DataFrame:
    """Estimate distinct subscribers per home network and month, plus a rollup row per network with a null month."""
    monthly_estimates = sketches.select(
        "hpmn", "usage_month", _estimate_cardinality(col("sketch"))
    )
    return monthly_estimates.unionByName(
        estimate_roamers(sketches), allowMissingColumns=True
    )

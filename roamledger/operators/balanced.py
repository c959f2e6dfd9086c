"""Balanced tariffs: traffic offset by return traffic is billed at a separate rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from roamledger.domain import LINE_PAIR_COLUMNS
from roamledger.functions.months import utc_midnight
from roamledger.functions.units import base_price, round_volume
from roamledger.operators.attainment import ENTRY_KEY, explode_inbound_entries
from roamledger.operators.lines import filter_valid_keys
from roamledger.operators.repeats import deduplicate_lines
from roamledger.scaling import skew_join

_ROUTE_KEY = (*LINE_PAIR_COLUMNS, "service_type")


def get_home_reported_traffic(lines: DataFrame) -> DataFrame:
    """Return the network pair, service, month and ``volume`` of each deduplicated home-reported line."""
    home_lines = filter_valid_keys(
        lines.filter("file_type = 'home'")
    ).withColumnRenamed("volume_charged", "volume")
    return deduplicate_lines(home_lines, *_ROUTE_KEY, "usage_month", "volume")


def _explode_routes(deals: DataFrame) -> DataFrame:
    """Explode each balanced tariff into a ``forward`` and a return row per network pair, with its ``price``."""
    directions_sql = f"stack(2, true, serving, served, false, served, serving) AS (forward, {', '.join(LINE_PAIR_COLUMNS)})"
    return (
        explode_inbound_entries(deals, "iot")
        .filter("entry.model_type = 'balanced'")
        .withColumns(
            {
                "price": base_price(col("entry"), "balanced_"),
                "service_type": col("entry.service"),
            }
        )
        .selectExpr(
            "*", "explode_outer(array_distinct(entry.serving_party)) AS serving"
        )
        .selectExpr("*", "explode_outer(array_distinct(entry.served_party)) AS served")
        .selectExpr("*", directions_sql)
    )


def compute_balanced_settlement(deals: DataFrame, traffic: DataFrame) -> DataFrame:
    """For each balanced tariff, compute the volume offset by return traffic, its charge, and the excess volume."""
    monthly_totals = traffic.groupBy(*_ROUTE_KEY, "usage_month").agg(
        F.sum("volume").alias("volume")
    )
    in_period = utc_midnight(col("usage_month")).between(
        col("start_period"), col("end_period")
    )
    return (
        skew_join(_explode_routes(deals), monthly_totals, _ROUTE_KEY)
        .withColumn("volume", when(in_period, col("volume")).otherwise(0.0))
        .groupBy(*ENTRY_KEY, "price")
        .agg(
            round_volume(expr("sum(IF(forward, volume, 0))")).alias("forward_volume"),
            round_volume(expr("sum(IF(forward, 0, volume))")).alias("return_volume"),
        )
        .withColumn(
            "balanced_volume", expr("greatest(least(forward_volume, return_volume), 0)")
        )
        .selectExpr(
            *ENTRY_KEY,
            "forward_volume",
            "return_volume",
            "balanced_volume",
            "forward_volume - balanced_volume AS excess_volume",
            "balanced_volume * price AS balanced_charge",
        )
    )

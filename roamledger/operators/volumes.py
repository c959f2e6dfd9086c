"""Aggregations of stored usage volume by contract, by deal entry and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    lead,
    lit,
)

from roamledger.domain import ENTRY_LISTS, PAIR_COLUMNS, TOLERANCE
from roamledger.functions.months import month_index, utc_month
from roamledger.operators.deal_book import get_inbound_entry_ids
from roamledger.operators.monthly import by_month
from roamledger.scaling import broadcast_if_few_keys, skew_join

VOLUME_KEY = ("contract_uuid", "kind", "item")

_ENTRY_KEY = ["contract_uuid", "kind", "entry_uuid"]


def explode_contract_items(monthly: DataFrame) -> DataFrame:
    """Explode each usage row that has a contract into one row per ``kind`` and ``item`` that it counts towards.

    The items are its negotiated tariff (or its service, on standard terms), its commitment and its default tariff.
    """
    items_sql = """stack(3,
        IF(service_uuid IS NULL, 'standard', 'iot'), coalesce(service_uuid, service_type),
        'commitment', commitment_uuid,
        'tap', tap_uuid) AS (kind, item)"""
    return (
        monthly.filter("contract_uuid IS NOT NULL")
        .selectExpr("*", items_sql)
        .filter("item IS NOT NULL")
    )


def contract_volumes(monthly: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate volume, row count and ``extra_aggs`` by contract, kind and item.

    All four kinds are computed in a single scan and shuffle.
    """
    base_aggs = (F.sum("volume").alias("volume"), count("*").alias("row_count"))
    return (
        explode_contract_items(monthly)
        .groupBy(*VOLUME_KEY)
        .agg(*base_aggs, *extra_aggs)
    )


def compute_affected_contract_volumes(monthly: DataFrame) -> DataFrame:
    """Compute ``contract_volumes`` for contracts with ``added`` rows, along with the volume excluding those rows."""
    affected_contracts = broadcast_if_few_keys(
        monthly.filter("added").select("contract_uuid").distinct()
    )
    return contract_volumes(
        skew_join(monthly, affected_contracts, ["contract_uuid"], "left_semi"),
        expr("sum(IF(added, 0, volume)) AS volume_before"),
        count_if("added").alias("added_rows"),
    )


def _get_used_entries(monthly: DataFrame) -> DataFrame:
    return (
        contract_volumes(monthly)
        .filter("kind != 'standard'")
        .withColumnRenamed("item", "entry_uuid")
    )


def find_unused_entries(deals: DataFrame, monthly: DataFrame) -> DataFrame:
    """Find inbound entries with no stored usage, and orphaned usage that references an unknown entry or contract."""
    deal_entries = get_inbound_entry_ids(deals).withColumn("agreed", lit(True))
    unmatched_entries = deal_entries.join(
        _get_used_entries(monthly), _ENTRY_KEY, "full"
    ).filter("agreed IS NULL OR row_count IS NULL")
    return skew_join(
        unmatched_entries,
        deals.selectExpr("contract_uuid", "true AS known"),
        ["contract_uuid"],
    ).selectExpr(
        *_ENTRY_KEY,
        "CASE WHEN agreed THEN 'unused' WHEN known THEN 'unknown_entry' ELSE 'unknown_contract' END AS status",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(volume, 0) AS volume",
    )


def find_dropped_entries_in_use(
    deals: DataFrame, amendments: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Find current inbound entries that have stored usage but are missing from their contract's amendment."""
    new_ids_sql = ", ".join(
        f"'{kind}', inbound.{name}.uuid" for kind, name in ENTRY_LISTS.items()
    )
    amended_ids = amendments.selectExpr(
        "contract_uuid", "document_id", f"map({new_ids_sql}) AS new_ids"
    )
    return (
        get_inbound_entry_ids(deals)
        .join(amended_ids, "contract_uuid")
        .filter("array_contains(new_ids[kind], entry_uuid) IS NOT TRUE")
        .join(_get_used_entries(monthly), _ENTRY_KEY)
        .select(*_ENTRY_KEY, "document_id", "row_count", "volume")
    )


def compute_standard_terms_share(monthly: DataFrame) -> DataFrame:
    """Compute standard-terms volume and share, and uncontracted volume, by home network, month and service."""
    return (
        by_month(monthly)
        .groupBy("hpmn", "usage_month", "service_type")
        .agg(
            F.sum("volume").alias("volume"),
            expr(
                "sum(IF(contract_uuid IS NOT NULL AND service_uuid IS NULL, volume, 0)) AS standard_volume"
            ),
            expr("sum(IF(contract_uuid IS NULL, volume, 0)) AS uncontracted_volume"),
        )
        .withColumn(
            "standard_share",
            expr(f"IF(volume < {TOLERANCE}, NULL, standard_volume / volume)"),
        )
    )


def build_monthly_series(monthly: DataFrame) -> DataFrame:
    """Sum volume by network pair, service and month across all files."""
    return (
        by_month(monthly)
        .groupBy(*PAIR_COLUMNS, "service_type", "usage_month")
        .agg(F.sum("volume").alias("volume"))
    )


def volume_trends(monthly: DataFrame) -> DataFrame:
    """Return monthly volumes with their prior-month and prior-year values and a three-month moving average."""
    series_window = Window.partitionBy(*PAIR_COLUMNS, "service_type").orderBy(
        "month_no"
    )
    return (
        build_monthly_series(monthly)
        .withColumn("month_no", month_index(col("usage_month")))
        .withColumns(
            {
                "previous_month_volume": first("volume").over(
                    series_window.rangeBetween(-1, -1)
                ),
                "previous_year_volume": first("volume").over(
                    series_window.rangeBetween(-12, -12)
                ),
                "trailing_mean": avg("volume").over(series_window.rangeBetween(-2, 0)),
            }
        )
        .drop("month_no")
    )


def find_missing_months(monthly: DataFrame) -> DataFrame:
    """Find gaps in each network pair's monthly series, from its first month to the latest month in the table."""
    month_after_latest = monthly.select(
        add_months(utc_month(F.max("usage_month")), 1)
    ).scalar()
    next_month = lead("usage_month").over(
        Window.partitionBy(*PAIR_COLUMNS).orderBy("usage_month")
    )
    return (
        by_month(monthly.filter("hpmn != '' AND vpmn != ''"))
        .select(*PAIR_COLUMNS, "usage_month")
        .distinct()
        .withColumn("next_month", next_month)
        .withColumn("resumed", coalesce("next_month", month_after_latest))
        .select(
            *PAIR_COLUMNS,
            add_months("usage_month", 1).alias("first_missing"),
            add_months("resumed", -1).alias("last_missing"),
            (month_index(col("resumed")) - month_index(col("usage_month")) - 1).alias(
                "month_count"
            ),
            col("next_month").isNull().alias("still_missing"),
        )
        .filter("month_count > 0")
    )

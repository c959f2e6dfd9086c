"""Look up the deal in force for a network pair and month.

Lines are never joined directly to deals. They are first reduced to distinct pairs and months, so the cost of
a lookup does not depend on a pair's traffic volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, expr

from roamledger.domain import LINE_PAIR_COLUMNS, PAIR_COLUMNS
from roamledger.functions.months import utc_midnight
from roamledger.operators.lines import HAS_PAIR, filter_valid_keys, with_month
from roamledger.operators.repeats import (
    count_packed,
    deduplicate_lines,
    pack_ids,
    unpack_ids,
)
from roamledger.scaling import broadcast_if_bounded, skew_join
from roamledger.session import checkpointed

FILE_PAIR_KEY = ("file_uuid", *LINE_PAIR_COLUMNS)
PAIR_MONTH_KEY = (*LINE_PAIR_COLUMNS, "lookup_month")


def covered_pairs(
    deals: DataFrame, pair_columns: tuple[str, str] = PAIR_COLUMNS
) -> DataFrame:
    """Explode each deal into one row per distinct network pair that it covers, with the deal's period."""
    home_column, visitor_column = pair_columns
    deal_columns = ("contract_uuid", "start_period", "end_period")
    return (
        deals.selectExpr(
            *deal_columns,
            "visitor_pmns",
            f"explode(array_distinct(home_pmns)) AS {home_column}",
        )
        .selectExpr(
            *deal_columns,
            home_column,
            f"explode(array_distinct(visitor_pmns)) AS {visitor_column}",
        )
        .filter(f"{home_column} IS NOT NULL AND {visitor_column} IS NOT NULL")
    )


def find_deals_in_force(
    df: DataFrame,
    deals: DataFrame,
    keys: tuple[str, str, str] = PAIR_MONTH_KEY,
    most_rows: int | None = None,
) -> DataFrame:
    """Find the deal for each distinct combination of ``keys`` (home code, visitor code, month) in ``df``.

    A deal is a candidate if it covers the pair at the start of the month (midnight UTC). The latest-starting
    candidate is selected, with ties broken by the smallest UUID. Keys without a candidate are omitted.
    """
    home_column, visitor_column, month_column = keys
    distinct_keys = broadcast_if_bounded(df.select(*keys).distinct(), most_rows)
    candidates = skew_join(
        covered_pairs(deals, (home_column, visitor_column)),
        distinct_keys,
        [home_column, visitor_column],
        "inner",
    )
    return (
        candidates.filter(
            utc_midnight(col(month_column)).between(
                col("start_period"), col("end_period")
            )
        )
        .groupBy(*keys)
        .agg(
            expr(
                "min(struct(-unix_micros(start_period), contract_uuid)).contract_uuid AS contract_uuid"
            ),
            count("*").alias("candidate_count"),
        )
    )


def with_deal_in_force(
    df: DataFrame, deals: DataFrame, keys: tuple[str, str, str] = PAIR_MONTH_KEY
) -> DataFrame:
    """Add ``contract_uuid`` and ``candidate_count`` from ``find_deals_in_force``; both are null if no deal matches."""
    return skew_join(df, find_deals_in_force(df, deals, keys), keys)


def get_file_pairs(dated_lines: DataFrame) -> DataFrame:
    """Return the ``lookup_month`` per file and pair: its latest usage month, whose deal applies to all its lines."""
    return (
        dated_lines.filter(HAS_PAIR)
        .groupBy(*FILE_PAIR_KEY)
        .agg(F.max("usage_month").alias("lookup_month"))
    )


def match_pairs_to_deals(lines: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the deal for each file and network pair, with candidate and line counts."""
    file_pairs = checkpointed(
        with_month(
            pack_ids(lines.filter(HAS_PAIR), "line_id", [*FILE_PAIR_KEY, "call_month"])
        )
        .groupBy(*FILE_PAIR_KEY)
        .agg(
            F.max("usage_month").alias("lookup_month"),
            count_packed().alias("line_count"),
        )
    )
    return with_deal_in_force(file_pairs, deals).selectExpr(
        *FILE_PAIR_KEY,
        "lookup_month",
        "contract_uuid",
        "coalesce(candidate_count, 0) AS candidate_count",
        "line_count",
    )


def _get_covered_pairs(deals: DataFrame) -> DataFrame:
    """Return the pairs covered by a deal at any time. ``this_way`` is false if only the reverse direction is covered."""
    directions_sql = f"stack(2, hpmn, vpmn, true, vpmn, hpmn, false) AS ({', '.join(LINE_PAIR_COLUMNS)}, this_way)"
    return (
        covered_pairs(deals)
        .selectExpr(directions_sql)
        .groupBy(*LINE_PAIR_COLUMNS)
        .agg(bool_or("this_way").alias("this_way"))
    )


def find_uncovered_traffic(lines: DataFrame, deals: DataFrame) -> DataFrame:
    """Aggregate traffic with no matching deal by network pair, currency and reason."""
    reason_sql = """CASE
        WHEN lookup_month IS NULL THEN 'no_month'
        WHEN this_way THEN 'out_of_period'
        WHEN NOT this_way THEN 'reverse_only'
        ELSE 'no_deal'
    END"""
    uncovered_pairs = with_deal_in_force(
        get_file_pairs(with_month(lines)), deals
    ).filter("contract_uuid IS NULL")
    reasons = skew_join(
        uncovered_pairs, _get_covered_pairs(deals), LINE_PAIR_COLUMNS
    ).selectExpr(*FILE_PAIR_KEY, f"{reason_sql} AS reason")
    group_keys = (*LINE_PAIR_COLUMNS, "currency_code", "reason")
    return (
        deduplicate_lines(
            skew_join(lines, reasons, FILE_PAIR_KEY, "inner"),
            *group_keys,
            "file_uuid",
            "charge_excluding_tax",
        )
        .groupBy(*group_keys)
        .agg(
            count_distinct("file_uuid").alias("file_count"),
            count("*").alias("line_count"),
            F.sum("charge_excluding_tax").alias("charge"),
        )
    )


def find_late_line_mismatches(lines: DataFrame, deals: DataFrame) -> DataFrame:
    """Find late-arriving lines whose file's deal differs from the one in force in their usage month. Either may be null."""
    usage_month_keys = (*FILE_PAIR_KEY, "usage_month")
    packed_lines = checkpointed(
        filter_valid_keys(pack_ids(lines, "line_id", [*FILE_PAIR_KEY, "call_month"]))
    )
    # Window partitions stay small: one row per calendar month.
    late_months = (
        packed_lines.select(*usage_month_keys)
        .distinct()
        .withColumn(
            "lookup_month",
            F.max("usage_month").over(Window.partitionBy(*FILE_PAIR_KEY)),
        )
        .filter("usage_month < lookup_month")
    )
    month_lookups = late_months.selectExpr(
        "*", "explode(array(usage_month, lookup_month)) AS asked_month"
    )
    mismatches = (
        with_deal_in_force(month_lookups, deals, (*LINE_PAIR_COLUMNS, "asked_month"))
        .groupBy(*late_months.columns)
        .agg(
            expr(
                "max(IF(asked_month = usage_month, contract_uuid, NULL)) AS own_contract_uuid"
            ),
            expr(
                "max(IF(asked_month = lookup_month, contract_uuid, NULL)) AS file_contract_uuid"
            ),
        )
        .filter("NOT own_contract_uuid <=> file_contract_uuid")
    )
    mismatched_lines = unpack_ids(
        skew_join(packed_lines, mismatches, usage_month_keys, "inner"), "line_id"
    )
    return mismatched_lines.select(
        "line_id",
        "usage_month",
        "lookup_month",
        "own_contract_uuid",
        "file_contract_uuid",
    )

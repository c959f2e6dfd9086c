"""Operators for the monthly usage table, which has one row per file, month, network pair and service."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    expr,
    first,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
)

from roamledger.domain import (
    DESTINATION_CLASSES,
    LINE_PAIR_COLUMNS,
    PAIR_COLUMNS,
    TOLERANCE,
)
from roamledger.functions.ids import stable_uuid
from roamledger.functions.months import utc_date, utc_midnight, utc_month
from roamledger.functions.text import sql_list
from roamledger.operators.deal_lookup import get_file_pairs, with_deal_in_force
from roamledger.operators.lines import HAS_PAIR, filter_valid_keys
from roamledger.operators.rating import rate
from roamledger.operators.repeats import deduplicate_lines
from roamledger.scaling import skew_join, join_on_nullable_key, split_by_keys
from roamledger.sources.tables import SCHEMAS

MONTHLY_COLUMNS = tuple(SCHEMAS["monthly_usage"])
MONTHLY_KEY = ("file_uuid", "usage_month", *PAIR_COLUMNS, "service_type")
ENTRY_IDS = ("service_uuid", "commitment_uuid", "tap_uuid")

KeepStrategy = Literal["last", "first", "sum"]


def by_month(monthly: DataFrame) -> DataFrame:
    """Truncate ``usage_month`` to the first day of the month."""
    return monthly.withColumn("usage_month", utc_month(col("usage_month")))


def monthly_key_columns() -> list[Column]:
    """Return the monthly key expressions for usage lines that already have ``usage_month``."""
    return [
        col("file_uuid"),
        col("usage_month"),
        *(
            col(source).alias(target)
            for source, target in zip(LINE_PAIR_COLUMNS, PAIR_COLUMNS)
        ),
        coalesce("service_type", lit("")).alias("service_type"),
    ]


def aggregate_by_monthly_key(
    validated_lines: DataFrame, keep: KeepStrategy = "last"
) -> DataFrame:
    """Aggregate validated lines to one row per monthly key before rating.

    The volume and destination class come from the accepted line with the highest ``line_id``, or the lowest
    with ``keep="first"``. ``keep="sum"`` sums the volumes instead and requires deduplicated lines. Keys with
    only quarantined lines are retained with ``accepted_lines`` set to 0, because their month still affects
    the deal lookup.
    """
    if keep not in ("last", "first", "sum"):
        raise ValueError(f"keep must be last, first or sum, not {keep!r}")
    agg_func = "min_by" if keep == "first" else "max_by"
    accepted_id_sql = "IF(reason IS NULL, line_id, NULL)"
    accepted_volume_sql = "IF(reason IS NULL, volume_charged, NULL)"
    volume_sql = (
        f"sum({accepted_volume_sql})"
        if keep == "sum"
        else f"{agg_func}(volume_charged, {accepted_id_sql})"
    )
    # Encode the class as an integer; a string would force a sort aggregation instead of a hash aggregation.
    classes_sql = f"array({sql_list(DESTINATION_CLASSES)})"
    class_position_sql = f"{agg_func}(CAST(array_position({classes_sql}, destination_class) AS INT), {accepted_id_sql})"
    return (
        validated_lines.filter(HAS_PAIR)
        .groupBy(
            "file_uuid",
            "usage_month",
            *LINE_PAIR_COLUMNS,
            coalesce("service_type", lit("")).alias("service_type"),
        )
        .agg(
            expr(f"{volume_sql} AS volume"),
            expr(f"get({classes_sql}, {class_position_sql} - 1) AS destination_class"),
            expr(f"count({accepted_id_sql}) AS accepted_lines"),
        )
    )


def rate_monthly(aggregated: DataFrame, deals: DataFrame, row_count: int) -> DataFrame:
    """Rate the output of ``aggregate_by_monthly_key``. Rows without a deal get a null contract.

    ``aggregated`` has ``row_count`` rows and is scanned several times.
    """
    return (
        rate(
            aggregated.filter("accepted_lines > 0"),
            get_file_pairs(aggregated),
            deals,
            row_count,
        )
        .withColumnsRenamed(dict(zip(LINE_PAIR_COLUMNS, PAIR_COLUMNS)))
        .withColumn("monthly_uuid", stable_uuid("monthly", *MONTHLY_KEY))
        .withColumn("usage_month", utc_midnight(col("usage_month")))
        .select(*MONTHLY_COLUMNS, "accepted_lines")
    )


def filter_by_files(monthly: DataFrame, files: DataFrame) -> DataFrame:
    """Return the stored rows whose ``file_uuid`` is in ``files``. Rows from other files are only scanned."""
    return split_by_keys(monthly, files.select("file_uuid").distinct()).named


def match_existing_rows(new_rows: DataFrame, monthly: DataFrame) -> DataFrame:
    """Match new rows to stored rows by monthly key and reuse the stored UUID, the smallest for duplicate keys.

    The matched UUID is also returned as ``stored_uuid``. ``differs`` flags rows that are unmatched or changed.

    Both inputs are unioned and range-partitioned by key, network pair first, since a pair's rows share most IDs.
    A join would scatter these rows, hurting compression and preventing partial aggregation before a later shuffle.
    """
    value_columns = ("volume", "contract_uuid", *ENTRY_IDS)
    stored = monthly.groupBy(*MONTHLY_KEY).agg(
        F.min(struct("monthly_uuid", *value_columns)).alias("stored")
    )
    unchanged_sql = " AND ".join(f"{name} <=> stored.{name}" for name in value_columns)
    match_columns = {
        "monthly_uuid": coalesce("stored.monthly_uuid", "monthly_uuid"),
        "stored_uuid": col("stored.monthly_uuid"),
        "differs": expr(f"stored IS NULL OR NOT ({unchanged_sql})"),
    }
    partition_key = (
        *PAIR_COLUMNS,
        *(name for name in MONTHLY_KEY if name not in PAIR_COLUMNS),
    )
    return (
        new_rows.withColumn("is_new", lit(True))
        .unionByName(stored.dropna(subset=partition_key), allowMissingColumns=True)
        .repartitionByRange(*partition_key)
        .withColumn(
            "stored",
            first("stored", ignorenulls=True).over(Window.partitionBy(*partition_key)),
        )
        .filter("is_new")
        .withColumns(match_columns)
        .drop("stored", "is_new")
    )


def compare_keep_strategies(lines: DataFrame) -> DataFrame:
    """Return the first, last and summed volume for each monthly key with multiple lines."""
    return (
        deduplicate_lines(
            filter_valid_keys(lines), *monthly_key_columns(), "volume_charged"
        )
        .groupBy(*MONTHLY_KEY)
        .agg(
            count("*").alias("line_count"),
            min_by("volume_charged", "line_id").alias("first_volume"),
            max_by("volume_charged", "line_id").alias("last_volume"),
            F.sum("volume_charged").alias("summed_volume"),
        )
        .filter("line_count > 1")
    )


def misfiled_rows(monthly: DataFrame, deals: DataFrame) -> DataFrame:
    """Return stored rows whose contract differs from the one now in force for their network pair and month."""
    stored = by_month(monthly).withColumnRenamed(
        "contract_uuid", "stored_contract_uuid"
    )
    return (
        with_deal_in_force(stored, deals, (*PAIR_COLUMNS, "usage_month"))
        .filter("NOT stored_contract_uuid <=> contract_uuid")
        .selectExpr(
            "monthly_uuid",
            "file_uuid",
            "stored_contract_uuid",
            "contract_uuid AS due_contract_uuid",
            """CASE
                WHEN stored_contract_uuid IS NULL THEN 'gained'
                WHEN contract_uuid IS NULL THEN 'lost'
                ELSE 'moved'
            END AS change_kind""",
        )
    )


def deduplicate_monthly(monthly: DataFrame) -> DataFrame:
    """Deduplicate by monthly key, keeping the row with the smallest UUID.

    Timestamps are truncated to the month first. ``merged_rows`` is the number of input rows per key.
    """
    value_columns = [
        name for name in MONTHLY_COLUMNS if name not in (*MONTHLY_KEY, "monthly_uuid")
    ]
    return (
        by_month(monthly)
        .groupBy(*MONTHLY_KEY)
        .agg(
            F.min(struct("monthly_uuid", *value_columns)).alias("survivor"),
            count("*").alias("merged_rows"),
        )
        .select(*MONTHLY_KEY, "survivor.*", "merged_rows")
    )


def remap_links(
    links: DataFrame, monthly: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    """Remap each subscriber link's ``monthly_uuid`` to the row retained by deduplication."""
    duplicate_keys = deduplicated.filter("merged_rows > 1").selectExpr(
        *MONTHLY_KEY, "monthly_uuid AS survivor_uuid"
    )
    uuid_mapping = skew_join(
        by_month(monthly), duplicate_keys, MONTHLY_KEY, "inner"
    ).select("monthly_uuid", "survivor_uuid")
    return (
        join_on_nullable_key(links, uuid_mapping, "monthly_uuid", "link_uuid")
        .withColumn("monthly_uuid", coalesce("survivor_uuid", "monthly_uuid"))
        .drop("survivor_uuid")
    )


def find_multi_file_overlaps(monthly: DataFrame, registry: DataFrame) -> DataFrame:
    """Find traffic reported by multiple files, with its total volume and the volume in the latest file."""
    traffic_key = ("usage_month", *PAIR_COLUMNS, "service_type")
    file_volumes = (
        by_month(monthly).groupBy(*MONTHLY_KEY).agg(F.sum("volume").alias("volume"))
    )
    latest_first_sql = (
        "struct(uploaded_at IS NULL, -unix_micros(uploaded_at), file_uuid, volume)"
    )
    return (
        skew_join(
            file_volumes, registry.select("file_uuid", "uploaded_at"), ["file_uuid"]
        )
        .groupBy(*traffic_key)
        .agg(
            count("*").alias("file_count"),
            F.sum("volume").alias("total_volume"),
            expr(f"min({latest_first_sql}) AS latest"),
        )
        .filter("file_count > 1")
        .selectExpr(
            *traffic_key,
            "file_count",
            "total_volume",
            "latest.file_uuid AS latest_file_uuid",
            "latest.volume AS latest_volume",
        )
    )


def reconcile_daily(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Roll up daily volumes by month and compare them with the stored monthly volume for the same file and entries."""
    id_columns = ["file_uuid", *ENTRY_IDS]
    day = utc_date(col("usage_day"))
    # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
    daily_rollup = (
        daily.withColumns(
            {"usage_month": trunc(day, "month"), "day_no": dayofmonth(day)}
        )
        .groupBy(*id_columns, "usage_month")
        .agg(
            expr(
                "CAST(bit_count(bit_or(shiftleft(1L, day_no))) AS BIGINT) AS day_count"
            ),
            F.sum("volume").alias("daily_volume"),
        )
    )
    stored = (
        by_month(monthly)
        .groupBy(*id_columns, "usage_month")
        .agg(F.sum("volume").alias("monthly_volume"))
    )
    status_sql = f"""CASE
        WHEN monthly_volume IS NULL THEN 'no_monthly'
        WHEN abs(daily_volume - monthly_volume) < {TOLERANCE} THEN 'agrees'
        ELSE 'differs'
    END"""
    return daily_rollup.join(stored, [*id_columns, "usage_month"], "left").withColumn(
        "status", expr(status_sql)
    )

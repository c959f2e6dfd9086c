"""Referential integrity of the registry, monthly, daily and subscriber tables, which Parquet does not enforce."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from roamledger.functions.ids import UUID_PATTERN
from roamledger.operators.intake import deduplicate_registry
from roamledger.scaling import (
    with_bloom_filter_flag,
    skew_join,
    join_on_nullable_key,
    split_by_keys,
)
from roamledger.session import checkpointed, save_with_metrics

# Primary key column of each table.
PRIMARY_KEYS = {
    "file_registry": "file_uuid",
    "monthly_usage": "monthly_uuid",
    "daily_usage": "daily_uuid",
    "imsi_links": "link_uuid",
}

# (child table, parent table) pairs; the foreign key column has the same name as the parent's primary key.
FOREIGN_KEYS = (
    ("monthly_usage", "file_registry"),
    ("daily_usage", "file_registry"),
    ("imsi_links", "monthly_usage"),
    ("imsi_links", "daily_usage"),
)


class PurgeResult(NamedTuple):
    """The four tables after a purge, an audit row per deleted or updated row, and the files requested for purging."""

    tables: dict[str, DataFrame]
    effects: DataFrame
    files: DataFrame


def find_orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Find foreign key values that reference a missing row."""

    def find_orphans(child: str, parent: str) -> DataFrame:
        key_col = PRIMARY_KEYS[parent]
        child_rows = tables[child].filter(f"{key_col} IS NOT NULL")
        return skew_join(
            child_rows, tables[parent].select(key_col), [key_col], "left_anti"
        ).selectExpr(
            f"'{child}' AS table_name",
            f"'{key_col}' AS column_name",
            f"{PRIMARY_KEYS[child]} AS row_uuid",
            f"{key_col} AS missing_uuid",
        )

    return reduce(
        DataFrame.union, (find_orphans(child, parent) for child, parent in FOREIGN_KEYS)
    )


def count_malformed_uuids(tables: dict[str, DataFrame]) -> DataFrame:
    """Count non-null and malformed values per UUID column, with the smallest malformed value as an example."""

    def flag_malformed(table: str) -> DataFrame:
        uuid_cols = [name for name in tables[table].columns if name.endswith("_uuid")]
        malformed = when(~col("uuid").rlike(UUID_PATTERN), col("uuid"))
        return (
            tables[table]
            .unpivot([], uuid_cols, "column_name", "uuid")
            .filter("uuid IS NOT NULL")
            .select(
                lit(table).alias("table_name"),
                "column_name",
                malformed.alias("malformed"),
            )
        )

    return (
        reduce(DataFrame.union, map(flag_malformed, tables))
        .groupBy("table_name", "column_name", "malformed")
        .agg(count("*").alias("value_count"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            expr("sum(IF(malformed IS NULL, 0, value_count)) AS malformed_count"),
            F.min("malformed").alias("example"),
        )
    )


def find_duplicate_registrations(registry: DataFrame) -> DataFrame:
    """Return the ``file_uuid`` of every registration except the earliest for each content hash."""
    return registry.join(
        deduplicate_registry(registry).select("file_uuid"), "file_uuid", "left_anti"
    ).select("file_uuid")


def nullify_deleted_references(links: DataFrame, deleted_keys: DataFrame) -> DataFrame:
    """Return the links that reference a deleted monthly row, with ``monthly_uuid`` set to null."""
    affected_links = skew_join(
        links.filter("monthly_uuid IS NOT NULL"),
        deleted_keys,
        ["monthly_uuid"],
        "left_semi",
    )
    return affected_links.withColumn("monthly_uuid", lit(None).cast("string"))


def purge_files(tables: dict[str, DataFrame], files: DataFrame) -> PurgeResult:
    """Delete ``files``, cascade to their monthly and daily rows, and nullify subscriber references to those rows.

    Only potentially affected rows and links are shuffled. The rest pass through in their original order.
    Each table is read twice: once to find the affected rows, and once for the retained rows.
    """
    file_keys, file_count = save_with_metrics(files.select("file_uuid"))
    updated_tables, deleted_keys = {}, {}
    for table in ("file_registry", "monthly_usage", "daily_usage"):
        purged_rows, updated_tables[table] = split_by_keys(
            tables[table], file_keys, file_count
        )
        deleted_keys[table] = checkpointed(purged_rows.select(PRIMARY_KEYS[table]))

    flagged_links = tables["imsi_links"]
    for grain in ("monthly", "daily"):
        flagged_links = with_bloom_filter_flag(
            flagged_links, deleted_keys[f"{grain}_usage"], f"{grain}_candidate"
        )
    is_candidate = expr(
        "monthly_candidate AND monthly_uuid IS NOT NULL OR daily_candidate AND daily_uuid IS NOT NULL"
    )
    candidate_links = flagged_links.filter(is_candidate)
    for grain in ("monthly", "daily"):
        delete_markers = deleted_keys[f"{grain}_usage"].withColumn(
            f"{grain}_gone", lit(True)
        )
        candidate_links = join_on_nullable_key(
            candidate_links, delete_markers, f"{grain}_uuid", "link_uuid"
        )
    candidate_links = checkpointed(candidate_links)
    updated_links = candidate_links.selectExpr(
        "link_uuid",
        "IF(daily_gone, NULL, daily_uuid) AS daily_uuid",
        "IF(monthly_gone, NULL, monthly_uuid) AS monthly_uuid",
        "imsi",
    )
    updated_tables["imsi_links"] = (
        flagged_links.filter(~is_candidate)
        .select(updated_links.columns)
        .union(updated_links)
    )

    link_effects = candidate_links.filter("monthly_gone OR daily_gone").selectExpr(
        "'imsi_links' AS table_name",
        "link_uuid AS row_uuid",
        """CASE
            WHEN monthly_gone AND daily_gone THEN 'both_cleared'
            WHEN monthly_gone THEN 'monthly_cleared'
            ELSE 'daily_cleared'
        END AS effect""",
    )
    deletions = (
        df.selectExpr(f"'{table}'", PRIMARY_KEYS[table], "'deleted'")
        for table, df in deleted_keys.items()
    )
    return PurgeResult(
        updated_tables, reduce(DataFrame.union, deletions, link_effects), file_keys
    )

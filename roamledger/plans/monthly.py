"""Table maintenance jobs: merges, purges, compaction and integrity checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from roamledger.functions.months import utc_midnight
from roamledger.loading import TABLES_PER_FILE
from roamledger.operators import integrity, monthly
from roamledger.operators.lines import validate_lines
from roamledger.operators.monthly import (
    ENTRY_IDS,
    MONTHLY_COLUMNS,
    MONTHLY_KEY,
    KeepStrategy,
)
from roamledger.scaling import split_by_keys
from roamledger.session import checkpointed, materialized, save_with_metrics
from roamledger.sources.store import Store, partition_by_month


def _read_linked_tables(store: Store) -> dict[str, DataFrame]:
    return {table: store.read(table) for table in integrity.PRIMARY_KEYS}


def usage_to_monthly_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep: KeepStrategy = "last",
) -> DataFrame:
    """Rate the usage lines, upsert them into the monthly table, and return the table with each row's merge action.

    Only partitions containing changed rows are rewritten. Updated rows keep their UUID and inserted rows get
    a deterministic UUID derived from their key, so the upsert is idempotent: a rerun writes no monthly rows.
    """
    store = Store(spark, data_dir, out_dir)
    usage = store.read("usage_lines")
    existing = store.read("monthly_usage")
    validated = validate_lines(usage.distinct() if keep == "sum" else usage)
    with store.transaction() as transaction:
        rejected = validated.filter("reason IS NOT NULL").select(
            *usage.columns, "reason"
        )
        transaction.replace("quarantined_lines", rejected.distinct())
        aggregated, row_count = save_with_metrics(
            monthly.aggregate_by_monthly_key(validated, keep)
        )
        rated = monthly.rate_monthly(aggregated, store.read("deals"), row_count).filter(
            "contract_uuid IS NOT NULL"
        )
        matched = monthly.match_existing_rows(
            rated, monthly.filter_by_files(existing, aggregated)
        )
        upserts, _, changed_count, matched_count = save_with_metrics(
            matched, "count_if(differs)", "count(stored_uuid)", save=materialized
        )
        if changed_count:
            updated_keys = upserts.filter("differs AND stored_uuid IS NOT NULL").select(
                "monthly_uuid"
            )
            transaction.overwrite(
                "monthly_usage",
                updated_keys,
                upserts.filter("differs").select(*MONTHLY_COLUMNS),
            )

    value_columns = ("volume", "contract_uuid", *ENTRY_IDS)
    unmatched = split_by_keys(
        existing,
        upserts.filter("stored_uuid IS NOT NULL").select("monthly_uuid"),
        matched_count,
    ).others
    return unmatched.selectExpr(
        *MONTHLY_KEY,
        "monthly_uuid AS stored_uuid",
        "'kept' AS merge_action",
        *value_columns
    ).union(
        upserts.selectExpr(
            *MONTHLY_KEY,
            "stored_uuid",
            "IF(stored_uuid IS NULL, 'inserted', 'updated')",
            *value_columns
        )
    )


def monthly_collapse_loss(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the last, first and summed volumes wherever a file has multiple lines for one monthly key."""
    return monthly.compare_keep_strategies(
        Store(spark, data_dir, out_dir).read("usage_lines")
    )


def monthly_contract_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find stored rows assigned to the wrong contract after deals change, and write the list of files to reload."""
    store = Store(spark, data_dir, out_dir)
    mismatched = checkpointed(
        monthly.misfiled_rows(store.read("monthly_usage"), store.read("deals"))
    )
    store.save(
        "files_to_reload",
        mismatched.groupBy("file_uuid").agg(count("*").alias("misfiled_rows")),
    )
    return mismatched


def monthly_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the monthly table by key, rewrite it partitioned by month, and remap the subscriber links."""
    store = Store(spark, data_dir, out_dir)
    existing = store.read("monthly_usage")
    deduplicated = checkpointed(monthly.deduplicate_monthly(existing))
    partitioned = partition_by_month(deduplicated.select(*MONTHLY_COLUMNS))
    compacted = partitioned.withColumn("usage_month", utc_midnight(col("usage_month")))
    with store.transaction() as transaction:
        transaction.replace("monthly_usage", compacted, folder_per="month")
        links_future = transaction.replace(
            "imsi_links",
            monthly.remap_links(store.read("imsi_links"), existing, deduplicated),
        )

    link_counts = links_future.result().groupBy("monthly_uuid").count()
    return deduplicated.join(link_counts, "monthly_uuid", "left").selectExpr(
        "monthly_uuid",
        *MONTHLY_KEY,
        "volume",
        "contract_uuid",
        "merged_rows",
        "coalesce(count, 0) AS link_count"
    )


def monthly_multi_file_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find traffic that is double-counted in contract volumes because multiple files report it."""
    store = Store(spark, data_dir, out_dir)
    return monthly.find_multi_file_overlaps(
        store.read("monthly_usage"), store.read("file_registry")
    )


def daily_monthly_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the daily volumes by month and reconcile them with the stored monthly volumes."""
    store = Store(spark, data_dir, out_dir)
    return monthly.reconcile_daily(
        store.read("daily_usage"), store.read("monthly_usage")
    )


def file_purge_cascade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: DataFrame | Sequence[str] | None = None,
) -> DataFrame:
    """Cascade-delete files and their monthly and daily rows, null out links to them, and return all affected rows.

    ``files`` is a list of file UUIDs or a DataFrame with a ``file_uuid`` column. It defaults to the duplicate
    registrations: all but the first for each content hash. Lines and metadata stored when a file was loaded
    are also deleted. All tables are updated atomically.
    """
    store = Store(spark, data_dir, out_dir)
    tables = _read_linked_tables(store)
    if files is None:
        files = integrity.find_duplicate_registrations(tables["file_registry"])
    elif not isinstance(files, DataFrame):
        files = spark.createDataFrame(
            [(file_uuid,) for file_uuid in files], "file_uuid string"
        )
    purge = integrity.purge_files(tables, files)
    with store.transaction() as transaction:
        for table, df in purge.tables.items():
            transaction.replace(table, df)
        if store.was_written("load_audit"):
            audit_records = store.read("load_audit").join(
                purge.files, "file_uuid", "left_semi"
            )
            loaded_files = checkpointed(audit_records.select("file_uuid"))
            for table in () if loaded_files.isEmpty() else TABLES_PER_FILE:
                transaction.overwrite(table, loaded_files, store.read(table).limit(0))
        purge_log_future = transaction.append("purge_log", purge.effects)
    return purge_log_future.result()


def orphan_references(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List orphaned foreign keys across the registry, monthly, daily and subscriber tables."""
    return integrity.find_orphan_references(
        _read_linked_tables(Store(spark, data_dir, out_dir))
    )


def stored_uuid_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count malformed values in each UUID column of the stored tables; Parquet stores them as plain strings."""
    return integrity.count_malformed_uuids(
        _read_linked_tables(Store(spark, data_dir, out_dir))
    )

"""Jobs that load reports from the landing zone into the monthly usage table.

Every job accepts ``landing_dir``, a directory with one landing subdirectory per source. If it is omitted,
files are read from the ``landing_files`` table, an archive of those directories.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from roamledger.loading import Loader, key_rows_by_file_hash, screen_files
from roamledger.operators import billing, intake, integrity, load_audit
from roamledger.operators.monthly import (
    MONTHLY_COLUMNS,
    KeepStrategy,
    match_existing_rows,
    filter_by_files,
)
from roamledger.operators.reshape import LINE_VALUE_COLUMNS
from roamledger.operators.volumes import VOLUME_KEY, compute_affected_contract_volumes
from roamledger.plans.volumes import VOLUMES_MARK, overwrite_all_volumes
from roamledger.session import checkpointed
from roamledger.sources.landing import HASH_COLUMN, list_landed_files
from roamledger.sources.store import COMMIT_COLUMN, Store


def landing_to_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    keep: KeepStrategy = "last",
) -> DataFrame:
    """Load new reports from all sources, match them to deals and store their usage lines and monthly volumes.

    Returns the monthly rows. Files are registered in the same transaction that stores their rows, so reruns
    are idempotent and an interrupted run loses no data. When lines in a file share a month, network pair and
    service, ``keep`` selects whether the last, the first or their sum is stored.
    """
    store = Store(spark, data_dir, out_dir)
    with store.transaction() as transaction:
        load_result = Loader(
            store, transaction, list_landed_files(store, landing_dir), keep
        ).load_new_files()
    return key_rows_by_file_hash(
        load_result.monthly.result(), load_result.registrations
    ).drop("org_name")


def ingest_run_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load new reports and return per-file line counts: parsed, quarantined, without a deal, overwritten and stored."""
    store = Store(spark, data_dir, out_dir)
    with store.transaction() as transaction:
        load_result = Loader(
            store, transaction, list_landed_files(store, landing_dir)
        ).load_new_files()
    return load_result.audit.result().drop("file_uuid")


def landing_to_contract_volumes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    keep: KeepStrategy = "last",
) -> DataFrame:
    """Run the month-end pipeline: load new reports, then update the volumes of the affected contracts.

    The second stage incrementally processes all monthly rows added since the last volume update, so it also
    picks up rows from other jobs and from runs interrupted between the stages. If stored rows have been
    modified or purged since that update, the first stage recomputes the volumes of all contracts.
    """
    store = Store(spark, data_dir, out_dir)
    with store.transaction() as transaction:
        watermark = store.mark(VOLUMES_MARK)
        if watermark is None or not store.only_grew_since("monthly_usage", watermark):
            overwrite_all_volumes(store, transaction)
        Loader(
            store, transaction, list_landed_files(store, landing_dir), keep
        ).load_new_files()

    monthly_usage = store.read_with_commits("monthly_usage").withColumn(
        "added", col(COMMIT_COLUMN) > store.mark(VOLUMES_MARK)
    )
    volumes = checkpointed(compute_affected_contract_volumes(monthly_usage))
    with store.transaction() as transaction:
        transaction.upsert(
            "contract_volumes",
            volumes.select(*VOLUME_KEY, "volume", "row_count"),
            ["contract_uuid"],
        )
        transaction.marks[VOLUMES_MARK] = store.last_commit("monthly_usage")
    return volumes.selectExpr(
        *VOLUME_KEY, "volume_before", "volume AS volume_after", "added_rows"
    )


def landing_restart_recovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    keep: KeepStrategy = "last",
) -> DataFrame:
    """Load landed files that are registered but have no stored rows, reusing their existing registration."""
    store = Store(spark, data_dir, out_dir)
    files = list_landed_files(store, landing_dir)
    registry = store.read("file_registry")
    monthly_usage = store.read("monthly_usage")
    unloaded_files = checkpointed(
        intake.find_unloaded_registered_files(
            screen_files(store, files), registry, monthly_usage
        )
    )
    with store.transaction() as transaction:
        loader = Loader(store, transaction, files, keep, again=True)
        recovered = loader.insert(loader.rate(unloaded_files).rows)
    return load_audit.with_stored_totals(
        unloaded_files.select(HASH_COLUMN, "file_id", "file_uuid"), recovered.result()
    )


def landing_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    keep: KeepStrategy = "last",
    listed_only: bool = False,
) -> DataFrame:
    """Reload previously loaded files after deals or mappings change, overwriting their stored rows.

    Each file ends up with the same rows, lines and notes as on an initial load. Rows with an unchanged key keep
    their UUID, returned as ``stored_uuid``; references to deleted rows are set to null. With ``listed_only``,
    only the files listed by the latest ``monthly_contract_backfill`` run are reloaded.
    """
    store = Store(spark, data_dir, out_dir)
    files = list_landed_files(store, landing_dir)
    monthly_usage = store.read("monthly_usage")
    reload_scope = store.read("files_to_reload") if listed_only else monthly_usage
    selected_files = checkpointed(
        intake.find_loaded_registered_files(
            screen_files(store, files), store.read("file_registry"), reload_scope
        )
    )
    with store.transaction() as transaction:
        rated_rows = (
            Loader(store, transaction, files, keep, again=True)
            .rate(selected_files)
            .rows
        )
        existing_rows = filter_by_files(monthly_usage, selected_files)
        reloaded_rows = checkpointed(
            match_existing_rows(
                rated_rows.filter("contract_uuid IS NOT NULL"), existing_rows
            )
        )
        transaction.overwrite(
            "monthly_usage",
            selected_files.select("file_uuid"),
            reloaded_rows.select(*MONTHLY_COLUMNS),
        )
        deleted_uuids = existing_rows.join(
            reloaded_rows, "monthly_uuid", "left_anti"
        ).select("monthly_uuid")
        updated_links = checkpointed(
            integrity.nullify_deleted_references(
                store.read("imsi_links"), deleted_uuids
            )
        )
        if not updated_links.isEmpty():
            transaction.overwrite(
                "imsi_links", updated_links.select("link_uuid"), updated_links
            )
    return reloaded_rows.select(*MONTHLY_COLUMNS, "stored_uuid").drop("monthly_uuid")


def landing_to_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    keep: KeepStrategy = "last",
) -> DataFrame:
    """Load new reports, overwrite the disputes table, and return the reconciliation rows affected by the new lines.

    ``status_before`` shows which disputes the reports open, change or settle. The load and the disputes are
    committed in one transaction, so an interrupted run writes neither.
    """
    store = Store(spark, data_dir, out_dir)
    with store.transaction() as transaction:
        load_result = Loader(
            store, transaction, list_landed_files(store, landing_dir), keep
        ).load_new_files()
        reconciled = checkpointed(
            billing.reconcile_added_lines(
                store.read("usage_lines"), load_result.lines.result()
            )
        )
        transaction.replace(
            "disputes",
            reconciled.filter("status != 'agreed'").drop(
                "status_before", "added_lines"
            ),
        )
    return reconciled.filter("added_lines > 0")


def landing_to_usage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Normalise new reports of any layout into one long-format usage table, without loading or registering them."""
    store = Store(spark, data_dir, out_dir)
    with store.transaction() as transaction:
        loader = Loader(store, transaction, list_landed_files(store, landing_dir))
        parsed_lines = loader.parse(
            loader.screen_and_log().filter("status = 'new'")
        ).rows.filter("file_row > 0")
        usage_lines = parsed_lines.drop(
            "obstacle", "record_count", "id_count"
        ).withColumnRenamed("landed_at", "received_at")
        usage_write = transaction.replace("new_usage_lines", usage_lines)
    return usage_write.result().select(
        "file_id", "file_row", "mapping_id", *LINE_VALUE_COLUMNS
    )


def landing_file_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Classify landed files by name and content hash, and log whether each is new or why it was skipped."""
    store = Store(spark, data_dir, out_dir)
    with store.transaction() as transaction:
        classified_files = Loader(
            store, transaction, list_landed_files(store, landing_dir)
        ).screen_and_log(hash_all=True)
    return classified_files.select("file_id", HASH_COLUMN, "status")


def file_registry_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Register new files without loading them, and return the registry deduplicated by content hash."""
    store = Store(spark, data_dir, out_dir)
    stored_uuid = when(
        col(COMMIT_COLUMN) <= store.last_commit("file_registry"), col("file_uuid")
    )
    with store.transaction() as transaction:
        transaction.append(
            "file_registry",
            intake.get_new_registrations(
                screen_files(store, list_landed_files(store, landing_dir))
            ),
        )
    return intake.deduplicate_registry(store.read_with_commits("file_registry")).select(
        HASH_COLUMN,
        stored_uuid.alias("stored_uuid"),
        "uploaded_at",
        "org_name",
        "registrations",
    )


def file_name_attributes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Parse the owner, short network code and file type from each landed file's name, using its source's settings."""
    store = Store(spark, data_dir, out_dir)
    file_attributes = intake.with_source_settings(
        list_landed_files(store, landing_dir), store.read("feed_sources")
    )
    return file_attributes.select("file_id", "owner_pmn", "pmn_code", "file_type")

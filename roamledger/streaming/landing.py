"""Streaming jobs that ingest and monitor incoming report files.

Both take ``landing_dir``, which contains one landing directory per source. If it is unset, they stream from the
``landing_files`` table, an archive of those directories.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, window

from roamledger.functions.months import MICROS_PER_DAY, utc_date
from roamledger.loading import Loader, key_rows_by_file_hash
from roamledger.operators.monthly import KeepStrategy
from roamledger.sources.landing import HASH_COLUMN, stream_archived_files, with_hash
from roamledger.sources.store import Store, Transaction
from roamledger.streaming.runner import CATCH_UP, Polling, run_stream, watch_folders

_WINDOW = ("org_name", "window_start")
_WINDOW_DAYS = 7


def landing_watch_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    keep: KeepStrategy = "last",
    polling: Polling = CATCH_UP,
) -> DataFrame:
    """Ingest landed files from all sources exactly once, deduplicated by content, and return all rows the stream stored.

    Each micro-batch runs a regular batch load. Loaded files are tracked in the registry rather than in streaming
    state, so streaming and batch loads can alternate on the same tables, and every micro-batch sees the current deals.
    """
    store = Store(spark, data_dir, out_dir)

    def load_batch(files: DataFrame, transaction: Transaction) -> None:
        load_result = Loader(store, transaction, files, keep).load_new_files()
        transaction.append("watched_files", load_result.registrations)

    if landing_dir:
        watch_folders(store, "landing_watch", landing_dir, load_batch, polling)
    else:
        run_stream(
            store,
            "landing_watch",
            stream_archived_files(store, polling.files_per_batch),
            load_batch,
            polling,
        )
    return key_rows_by_file_hash(
        store.read("monthly_usage"), store.read("watched_files")
    )


def feed_activity(files: DataFrame) -> DataFrame:
    """Count files, bytes, empty files and distinct hashes per source over seven-day windows starting every midnight.

    Structured Streaming does not support distinct counts, so hashes are deduplicated per source and window, then
    unioned in as separate rows. That state is keyed by hash, which avoids skew even if one source sends most files.
    """
    deliveries_df = (
        files.selectExpr(
            "org_name",
            "landed_at",
            "file_size AS bytes",
            f"unhex({HASH_COLUMN}) AS hash",
        )
        .withColumn("week", window("landed_at", f"{_WINDOW_DAYS} days", "1 day"))
        .withColumn("window_start", utc_date(col("week.start")))
    )
    distinct_hashes_df = (
        deliveries_df.filter("bytes > 0").select(*_WINDOW, "hash").dropDuplicates()
    )
    return (
        deliveries_df.select(*_WINDOW, "bytes")
        .unionByName(distinct_hashes_df, allowMissingColumns=True)
        .groupBy(*_WINDOW)
        .agg(
            count("bytes").alias("file_count"),
            F.sum("bytes").alias("byte_count"),
            expr("count_if(bytes = 0) AS empty_count"),
            count("hash").alias("distinct_contents"),
        )
    )


def stream_feed_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    polling: Polling = CATCH_UP,
) -> DataFrame:
    """Monitor each source's deliveries over sliding seven-day windows."""
    store = Store(spark, data_dir, out_dir)

    def upsert_activity(activity_df: DataFrame, transaction: Transaction) -> None:
        transaction.upsert("feed_activity", activity_df, _WINDOW)

    def recompute_affected_windows(files: DataFrame, transaction: Transaction) -> None:
        hashed_df = with_hash(files).select(
            "org_name", "landed_at", "file_size", HASH_COLUMN
        )
        deliveries_df = transaction.append("feed_deliveries", hashed_df).result()
        affected_windows_df = feed_activity(deliveries_df).select(*_WINDOW)
        if store.was_written("feed_deliveries"):
            min_us, max_us = deliveries_df.selectExpr(
                "unix_micros(min(landed_at))", "unix_micros(max(landed_at))"
            ).first()
            window_us = _WINDOW_DAYS * MICROS_PER_DAY
            time_filter = f"landed_at BETWEEN timestamp_micros({min_us - window_us}) AND timestamp_micros({max_us + window_us})"
            deliveries_df = deliveries_df.unionByName(
                store.read("feed_deliveries").filter(time_filter)
            )
        upsert_activity(
            feed_activity(deliveries_df).join(
                affected_windows_df, list(_WINDOW), "left_semi"
            ),
            transaction,
        )

    if landing_dir:
        watch_folders(
            store, "feed_activity", landing_dir, recompute_affected_windows, polling
        )
    else:
        files = with_hash(stream_archived_files(store, polling.files_per_batch))
        run_stream(
            store, "feed_activity", feed_activity(files), upsert_activity, polling
        )
    return store.read("feed_activity")

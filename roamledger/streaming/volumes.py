"""Streaming queries that incrementally maintain contract volumes as the stored monthly table changes.

The table consists of immutable directories: its input files and one directory per commit. Each is aggregated once,
when it appears. A merge, reload or purge replaces older directories with a new one, invalidating their partial
aggregates. Totals are never updated by subtraction, so NaNs and rounding errors do not outlive their source rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from roamledger.functions.months import utc_month
from roamledger.functions.units import round_volume
from roamledger.operators.volumes import VOLUME_KEY, explode_contract_items
from roamledger.scaling import broadcast_if_small, skew_join
from roamledger.sources.store import COMMIT_COLUMN, Store, Transaction
from roamledger.sources.tables import stream_table
from roamledger.streaming.runner import (
    CATCH_UP,
    Polling,
    run_stream,
    with_commit_trigger,
)


def _aggregate_by_commit(monthly_df: DataFrame) -> DataFrame:
    return (
        explode_contract_items(monthly_df)
        .groupBy(*VOLUME_KEY, col(COMMIT_COLUMN).alias("rows_of_commit"))
        .agg(
            F.sum("volume").alias("volume"),
            count("*").alias("row_count"),
            utc_month(F.max("usage_month")).alias("latest_month"),
        )
    )


def _merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy(*VOLUME_KEY).agg(
        F.sum("volume").alias("volume"),
        F.sum("row_count").alias("row_count"),
        F.max("latest_month").alias("latest_month"),
    )


def _maintain_volume_totals(
    store: Store, totals_table: str, polling: Polling
) -> DataFrame:
    """Incrementally update ``totals_table``. New input files and job commits both trigger a micro-batch."""
    partials_table = f"{totals_table}_by_commit"

    def update_totals(batch_df: DataFrame, transaction: Transaction) -> None:
        processed_commits = set(store.mark(partials_table, [0]))
        active_commits = store.commits_in("monthly_usage")
        input_df = batch_df.filter(
            isnotnull("contract_uuid") & lit(0 in active_commits)
        ).withColumn(COMMIT_COLUMN, lit(0))
        if (
            processed_commits == active_commits
            and store.was_written(totals_table)
            and input_df.isEmpty()
        ):
            return
        new_commits_df = store.read_with_commits("monthly_usage").filter(
            col(COMMIT_COLUMN).isin(active_commits - processed_commits)
        )
        partials_df = transaction.append(
            partials_table, _aggregate_by_commit(input_df.unionByName(new_commits_df))
        ).result()
        transaction.marks[partials_table] = sorted(active_commits)
        if not store.was_written(totals_table):
            transaction.replace(totals_table, _merge_partial_aggregates(partials_df))
        elif processed_commits <= active_commits:
            affected_keys_df = broadcast_if_small(partials_df.select(*VOLUME_KEY))
            existing_df = skew_join(
                store.read(totals_table), affected_keys_df, VOLUME_KEY, "left_semi"
            )
            transaction.upsert(
                totals_table,
                _merge_partial_aggregates(
                    partials_df.unionByName(existing_df, allowMissingColumns=True)
                ),
                VOLUME_KEY,
            )
        else:
            active_partials_df = store.read(partials_table).filter(
                col("rows_of_commit").isin(active_commits)
            )
            transaction.replace(
                totals_table,
                _merge_partial_aggregates(partials_df.unionByName(active_partials_df)),
            )

    monthly_df = stream_table(
        store.spark, store.data_dir, "monthly_usage", polling.files_per_batch
    )
    run_stream(
        store,
        totals_table,
        with_commit_trigger(store, monthly_df),
        update_totals,
        polling,
    )
    return store.read(totals_table)


def stream_contract_volumes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    polling: Polling = CATCH_UP,
) -> DataFrame:
    """Maintain the total volume and latest month per contract, kind and item as monthly rows arrive."""
    return _maintain_volume_totals(
        Store(spark, data_dir, out_dir), "live_contract_volumes", polling
    )


def stream_stored_volumes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    polling: Polling = CATCH_UP,
) -> DataFrame:
    """Maintain contract volumes as loads, merges, reloads and purges change the monthly table.

    Returns volumes rounded to four decimal places, so the result does not depend on the order of the changes.
    """
    totals_df = _maintain_volume_totals(
        Store(spark, data_dir, out_dir), "live_stored_volumes", polling
    )
    return totals_df.select(
        *VOLUME_KEY, round_volume(col("volume")).alias("volume"), "row_count"
    )

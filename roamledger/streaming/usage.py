"""Streaming queries over incoming usage lines and daily usage rows.

Reports can arrive months late and must still be counted, so none of these queries uses a watermark. Their
aggregates are independent of input order, and each micro-batch writes only the rows it changes.
"""

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roamledger.domain import LINE_PAIR_COLUMNS, PAIR_COLUMNS
from roamledger.functions.months import MICROS_PER_DAY, utc_date
from roamledger.functions.units import round_volume
from roamledger.operators.attainment import ENTRY_KEY, get_volume_commitments
from roamledger.operators.billing import REPORTING_SIDES
from roamledger.operators.deal_lookup import with_deal_in_force
from roamledger.operators.lines import validate_keys, filter_valid_keys
from roamledger.operators.monthly import MONTHLY_KEY, monthly_key_columns
from roamledger.scaling import skew_join
from roamledger.session import checkpointed, materialized, distribute_package
from roamledger.sources.store import Store, Transaction
from roamledger.sources.tables import stream_table
from roamledger.streaming.lines import LineBatch, stream_line_changes
from roamledger.streaming.runner import CATCH_UP, Polling, run_stream

ALERT_LEVELS = (50, 80, 100)

# Maximum number of days between the home and visiting reports for a month to count as matched.
MATCH_DAYS = 30

_MATCH_KEY = (*LINE_PAIR_COLUMNS, "usage_month")


def _get_latest_volumes(rows: DataFrame) -> DataFrame:
    latest_volume = max_by("volume", "line_id")
    return rows.groupBy(*MONTHLY_KEY).agg(
        F.max("line_id").alias("line_id"), latest_volume.alias("volume")
    )


def latest_lines(lines: DataFrame) -> DataFrame:
    """Return the highest ``line_id`` and its volume per monthly key, plus lines with invalid keys as ``rejected``.

    Rejected lines bypass the aggregation, so they add no streaming state. A single query and checkpoint feed
    both the monthly table and the quarantine table.
    """
    validated_df = validate_keys(lines)
    valid_df = validated_df.where("reason IS NULL").select(
        *monthly_key_columns(), "line_id", col("volume_charged").alias("volume")
    )
    rejected_df = validated_df.where("reason IS NOT NULL").select(
        struct(*lines.columns, "reason").alias("rejected")
    )
    return _get_latest_volumes(valid_df).unionByName(
        rejected_df, allowMissingColumns=True
    )


def stream_monthly_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    polling: Polling = CATCH_UP,
) -> DataFrame:
    """Upsert monthly usage enriched with contracts, handling late, duplicate and out-of-order usage lines."""
    store = Store(spark, data_dir, out_dir)

    def upsert_batch(batch: LineBatch) -> None:
        rejected_df = batch.rows.where("rejected IS NOT NULL").select("rejected.*")
        batch.write("live_quarantined_lines", rejected_df, ["line_id"])
        valid_df = batch.rows.where("rejected IS NULL").drop("rejected")
        latest_df = batch.with_earlier(
            "live_monthly_usage", valid_df, MONTHLY_KEY, _get_latest_volumes
        )
        enriched_df = with_deal_in_force(
            latest_df, store.read("deals"), (*PAIR_COLUMNS, "usage_month")
        )
        batch.write(
            "live_monthly_usage",
            enriched_df.select(*MONTHLY_KEY, "line_id", "volume", "contract_uuid"),
            MONTHLY_KEY,
        )

    stream_line_changes(
        store, "live_monthly_usage", latest_lines, upsert_batch, polling
    )
    return store.read("live_monthly_usage")


def _match_first_reports(arrivals: DataFrame) -> DataFrame:
    status_sql = f"""CASE
        WHEN visiting_received_at IS NULL THEN 'home_only'
        WHEN home_received_at IS NULL THEN 'visiting_only'
        WHEN abs(unix_micros(home_received_at) - unix_micros(visiting_received_at)) <= {MATCH_DAYS * MICROS_PER_DAY}
            THEN 'matched'
        ELSE 'matched_late'
    END"""
    first_arrival_exprs = (
        F.min(name).alias(name) for name in ("home_received_at", "visiting_received_at")
    )
    return (
        arrivals.groupBy(*_MATCH_KEY)
        .agg(*first_arrival_exprs)
        .withColumn("status", expr(status_sql))
    )


def match_reports(lines: DataFrame) -> DataFrame:
    """Return each side's first report time and the match status per network pair and month."""
    arrivals = filter_valid_keys(
        lines.where(col("file_type").isin(*REPORTING_SIDES))
    ).selectExpr(
        *_MATCH_KEY,
        "IF(file_type = 'home', received_at, NULL) AS home_received_at",
        "IF(file_type = 'visiting', received_at, NULL) AS visiting_received_at",
    )
    return _match_first_reports(arrivals)


def stream_pay_receive_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    polling: Polling = CATCH_UP,
) -> DataFrame:
    """Match each month's home and visiting reports as they arrive, flagging late or missing reports."""
    store = Store(spark, data_dir, out_dir)

    def upsert_batch(batch: LineBatch) -> None:
        matches_df = batch.with_earlier(
            "report_matches", batch.rows, _MATCH_KEY, _match_first_reports
        )
        batch.write("report_matches", matches_df, _MATCH_KEY)

    stream_line_changes(store, "report_matches", match_reports, upsert_batch, polling)
    return store.read("report_matches")


def _sum_within_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pdf.groupby(["commitment_uuid", "instant"], as_index=False).sum()


def _update_history_state(
    key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    history = Counter(dict(zip(*state.get)) if state.exists else {})
    for pdf in batches:
        for epoch_micros, volume, nan_count in zip(
            *(pdf[name].tolist() for name in ("instant", "volume", "not_a_number"))
        ):
            history[epoch_micros] += float("nan") if nan_count else volume
    state.update((list(history), list(history.values())))
    yield pd.DataFrame(
        {
            "commitment_uuid": key[0],
            "instant": list(history),
            "volume": list(history.values()),
        }
    )


def build_commitment_histories(daily_df: DataFrame) -> DataFrame:
    """Return the full history of ``volume`` by ``usage_day`` from streaming state for each commitment in a batch.

    Rows are pre-aggregated within each partition, so a hot key shuffles few rows to the task holding its state.
    pandas skips NaN in sums and returns it to Spark as null, so NaN is tracked with a flag and restored at the end.
    """
    distribute_package(daily_df.sparkSession)
    usage_df = daily_df.selectExpr(
        "commitment_uuid",
        "unix_micros(usage_day) AS instant",
        "volume",
        "BIGINT(isnan(volume)) AS not_a_number",
    )
    return (
        usage_df.mapInPandas(_sum_within_partition, usage_df.schema)
        .groupBy("commitment_uuid")
        .applyInPandasWithState(
            _update_history_state,
            "commitment_uuid string, instant bigint, volume double",
            "instants array<bigint>, volumes array<double>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("usage_day", timestamp_micros("instant"))
        .fillna({"volume": float("nan")})
    )


def find_alert_level_crossings(
    commitments: DataFrame, daily_totals_df: DataFrame
) -> DataFrame:
    """Return the first day each commitment with usage reached each alert level, or null if it never did."""
    running_volume = round_volume(
        F.sum("volume").over(Window.partitionBy(*ENTRY_KEY).orderBy("day"))
    )
    level_reached = col("running_volume") >= round_volume(
        expr("target * level_pct / 100")
    )
    return (
        skew_join(daily_totals_df, commitments, ["commitment_uuid"], "inner")
        .where("usage_day >= start_period AND usage_day <= end_period")
        .groupBy(*ENTRY_KEY, "target", utc_date(col("usage_day")).alias("day"))
        .agg(F.sum("volume").alias("volume"))
        .withColumn("running_volume", running_volume)
        .withColumn("level_pct", explode(lit(list(ALERT_LEVELS))))
        .withColumn("reached_on", when(level_reached, col("day")))
        .groupBy(*ENTRY_KEY, "level_pct")
        .agg(
            F.min("reached_on").alias("reached_on"),
            min_by("running_volume", "reached_on").alias("running_volume"),
        )
    )


def stream_commitment_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    polling: Polling = CATCH_UP,
) -> DataFrame:
    """Emit alerts when cumulative daily usage reaches 50, 80 and 100 percent of a volume commitment.

    A late row or a credit can change an alert's date or retract it, so each batch recomputes all levels for the
    affected commitments from their daily totals in streaming state. In the output table, unreached levels have
    a null date. Commitments are extracted from the deals table once per table version.
    """
    store = Store(spark, data_dir, out_dir)

    @lru_cache(maxsize=1)
    def load_commitments(deal_files: frozenset[str]) -> DataFrame:
        targets_df = get_volume_commitments(store.read("deals")).where("target > 0")
        return materialized(
            targets_df.select(
                *ENTRY_KEY, "commitment_uuid", "start_period", "end_period", "target"
            )
        )

    def upsert_alerts(histories_df: DataFrame, transaction: Transaction) -> None:
        commitments = load_commitments(frozenset(store.read("deals").inputFiles()))
        transaction.upsert(
            "commitment_alerts",
            find_alert_level_crossings(commitments, checkpointed(histories_df)),
            ENTRY_KEY,
        )

    daily_df = stream_table(spark, data_dir, "daily_usage", polling.files_per_batch)
    run_stream(
        store,
        "commitment_alerts",
        build_commitment_histories(daily_df),
        upsert_alerts,
        polling,
    )
    return store.read("commitment_alerts").where("reached_on IS NOT NULL")

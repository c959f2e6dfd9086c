"""Run streaming queries with exactly-once writes to the output tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from roamledger.session import checkpointed, new_scratch_path
from roamledger.sources.landing import list_landed_files
from roamledger.sources.store import Store, Transaction
from roamledger.sources.tables import stream_options


@dataclass(frozen=True)
class Polling:
    """Trigger settings for a stream.

    By default the stream processes the input that arrived since its last run and stops. With ``follow`` it polls
    every ``poll_seconds`` until stopped. ``files_per_batch`` limits the size of a micro-batch.
    """

    follow: bool = False
    poll_seconds: float = 10.0
    files_per_batch: int | None = None


CATCH_UP = Polling()


@contextmanager
def _enable_adaptive_execution(stream_session: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE. Stateful streams disable it, but micro-batch joins need it to handle skewed keys."""
    conf_key = "spark.sql.adaptive.enabled"
    previous_value = stream_session.conf.get(conf_key)
    stream_session.conf.set(conf_key, "true")
    try:
        yield
    finally:
        stream_session.conf.set(conf_key, previous_value)


def _run_query(writer: DataStreamWriter, checkpoint_dir: str, polling: Polling) -> None:
    trigger = (
        {"processingTime": f"{polling.poll_seconds} seconds"}
        if polling.follow
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def with_commit_trigger(store: Store, stream_df: DataFrame) -> DataFrame:
    """Return ``stream_df`` with an extra source that triggers a micro-batch, possibly empty, whenever a job commits."""
    commits_df = store.spark.readStream.options(**stream_options(None)).text(
        store.commit_files, wholetext=True
    )
    return stream_df.unionByName(
        commits_df.filter("false").select(), allowMissingColumns=True
    )


def run_stream(
    store: Store,
    stream_name: str,
    df: DataFrame,
    write_batch: Callable[[DataFrame, Transaction], None],
    polling: Polling,
) -> None:
    """Call ``write_batch`` in a separate transaction for each micro-batch of new or updated rows in ``df``.

    The batch ID is committed with the writes to make them idempotent. If the stream stops after that commit but
    before Spark checkpoints the batch as complete, the replay is detected and writes nothing.
    """
    last_batch_key = f"{stream_name}.last_batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        if batch_id <= store.mark(last_batch_key, -1):
            # A replayed batch must still be evaluated so that Spark commits its state store updates.
            batch_df.write.save(format="noop", mode="append")
            return
        with _enable_adaptive_execution(
            batch_df.sparkSession
        ), store.transaction() as transaction:
            write_batch(batch_df, transaction)
            if transaction.tables:
                transaction.marks[last_batch_key] = batch_id
        for table in transaction.tables:
            store.merge_small_changes(table)

    _run_query(
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        f"{store.out_dir}/_streams/{stream_name}",
        polling,
    )

    if store.mark(last_batch_key) is None:
        # No input has arrived yet. Write an empty batch to create the tables so they can be read.
        with store.transaction() as transaction:
            write_batch(store.spark.createDataFrame([], df.schema), transaction)


def watch_folders(
    store: Store,
    stream_name: str,
    landing_dir: str,
    write_batch: Callable[[DataFrame, Transaction], None],
    polling: Polling,
) -> None:
    """Process new or modified files under ``landing_dir``, oldest first, with the same semantics as ``run_stream``.

    Spark's file source skips empty and hidden files, so each poll lists the directories instead. A batch's files
    are marked as processed in the same transaction as its writes.
    """
    seen_table = f"{stream_name}_seen_files"

    def poll() -> None:
        store.refresh()
        files_df = list_landed_files(store, landing_dir)
        while True:
            pending_df = (
                files_df.join(store.read(seen_table), "file_id", "left_anti")
                if store.was_written(seen_table)
                else files_df
            )
            if polling.files_per_batch:
                pending_df = pending_df.orderBy("landed_at", "file_id").limit(
                    polling.files_per_batch
                )
            batch_df = checkpointed(pending_df)
            if store.was_written(seen_table) and batch_df.isEmpty():
                return
            with store.transaction() as transaction:
                write_batch(batch_df, transaction)
                transaction.append(seen_table, batch_df.select("file_id"))
            for table in transaction.tables:
                store.merge_small_changes(table)

    if polling.follow:
        trigger_df = store.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        _run_query(
            trigger_df.writeStream.foreachBatch(lambda _df, _batch_id: poll()),
            new_scratch_path(store.spark),
            polling,
        )
    else:
        poll()

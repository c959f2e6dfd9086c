"""Incrementally aggregate usage lines from both the input table and the parts written by load jobs.

Input lines are aggregated in streaming state, and each written part is aggregated once, when its commit appears.
A reload or purge replaces older parts with a new one. Min and max aggregates cannot be retracted, so the micro-batch
that detects this runs a full refresh over the entire table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roamledger.scaling import broadcast_if_few_keys, skew_join
from roamledger.session import checkpointed
from roamledger.sources.store import COMMIT_COLUMN, Store, Transaction
from roamledger.sources.tables import stream_table
from roamledger.streaming.runner import Polling, run_stream, with_commit_trigger

SummaryFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LineBatch:
    """Aggregated ``rows`` for the keys affected by new lines, or for all keys on a full refresh (``whole``)."""

    store: Store
    transaction: Transaction
    rows: DataFrame
    whole: bool

    def with_earlier(
        self, table: str, df: DataFrame, keys: Sequence[str], combine: SummaryFunction
    ) -> DataFrame:
        """Combine ``df`` with the existing rows for its keys in ``table``, since streaming state excludes loaded lines."""
        if self.whole or not self.store.was_written("usage_lines"):
            return df
        if self.store.was_written(table):
            existing_df = skew_join(
                self.store.read(table),
                broadcast_if_few_keys(df.select(*keys)),
                keys,
                "left_semi",
            )
            df = df.union(existing_df.select(df.columns))
        return combine(df)

    def write(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``, or replace the table on a full refresh."""
        if self.whole:
            self.transaction.replace(table, df)
        else:
            self.transaction.upsert(table, df, keys)


def stream_line_changes(
    store: Store,
    stream_name: str,
    aggregate: SummaryFunction,
    write_batch: Callable[[LineBatch], None],
    polling: Polling,
) -> None:
    """Call ``write_batch`` for every change to the usage lines. ``aggregate`` must be insensitive to duplicate lines."""
    commits_key = f"{stream_name}.commits"

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        processed_commits = set(store.mark(commits_key, []))
        current_commits = store.commits_in("usage_lines")
        summary_df = checkpointed(batch_df).filter(lit(0 in current_commits))
        if processed_commits == current_commits and summary_df.isEmpty():
            return
        is_full_refresh = not processed_commits <= current_commits
        if is_full_refresh:
            summary_df = checkpointed(aggregate(store.read("usage_lines")))
        elif new_commits := current_commits - processed_commits - {0}:
            loaded_df = (
                store.read_with_commits("usage_lines")
                .filter(col(COMMIT_COLUMN).isin(new_commits))
                .drop(COMMIT_COLUMN)
            )
            summary_df = summary_df.unionByName(checkpointed(aggregate(loaded_df)))
        transaction.marks[commits_key] = sorted(current_commits)
        write_batch(LineBatch(store, transaction, summary_df, is_full_refresh))

    lines_df = stream_table(
        store.spark, store.data_dir, "usage_lines", polling.files_per_batch
    )
    run_stream(
        store,
        stream_name,
        with_commit_trigger(store, aggregate(lines_df)),
        process_batch,
        polling,
    )

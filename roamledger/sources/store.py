"""Transactional table storage for jobs.

``data_dir`` holds the read-only input tables. ``out_dir`` holds all job output, as immutable directories
of plain Parquet files that are never deleted::

    out_dir/monthly_usage/commit=7/write=3f9c01d2/part-*.parquet
    out_dir/_commits/0000000007.json

The latest manifest in ``_commits`` lists the directories that make up each table. It is written last, so a
transaction is atomic across all its tables, and an interrupted one has no visible effect. An append or upsert
writes only the incoming rows; an overwrite also rewrites the directories that contain its keys.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit

from roamledger.functions.months import utc_midnight
from roamledger.scaling import broadcast_if_small, skew_join, split_by_keys
from roamledger.session import new_scratch_path
from roamledger.sources import manifest
from roamledger.sources.manifest import (
    ConcurrentWriteError,
    Manifest,
    WriteMode,
    Part,
    Table,
)
from roamledger.sources.tables import SCHEMAS, read_table

logger = logging.getLogger(__name__)

COMMIT_COLUMN = "commit"

# Number of incremental writes to a table that are compacted into one part.
CHANGES_PER_MERGE = 32

_MAX_CONCURRENT_WRITES = 8

# These options preserve whitespace-padded codes, quotes and line breaks in CSV files.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}, "csv": _CSV_OPTIONS}
# A null sentinel that never occurs in the data makes Spark distinguish an empty field (null) from "" (empty string).
_READ_OPTIONS = {"parquet": {}, "csv": {**_CSV_OPTIONS, "nullValue": chr(0xFFFF)}}


class Store:
    """A snapshot of the input tables with committed changes applied.

    Without ``out_dir``, this is a dry run: changes go to a scratch directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._out_dir = str(out_dir).rstrip("/") if out_dir else None
        self._manifest = (
            manifest.read_latest_manifest(spark, self._out_dir)
            if self._out_dir
            else Manifest()
        )

    @property
    def out_dir(self) -> str:
        """The root directory for all writes."""
        if self._out_dir is None:
            self._out_dir = new_scratch_path(self.spark)
            logger.info("no out_dir given; writing to %s", self._out_dir)
        return self._out_dir

    @property
    def commit_number(self) -> int:
        """The commit number of the current snapshot, or 0 before the first commit."""
        return self._manifest.commit

    @property
    def commit_files(self) -> str:
        """A glob that matches the manifest files, one per commit."""
        return f"{self.out_dir}/_commits/*.json"

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        self._manifest = self._newest_manifest()

    def was_written(self, table: str) -> bool:
        """Return whether any job has written to the table."""
        return table in self._manifest.tables

    def parts(self, table: str) -> list[Part]:
        """Return a table's committed parts, oldest first."""
        return self._manifest.tables[table].parts if self.was_written(table) else []

    def folders(self, table: str) -> list[str]:
        """Return the directory paths of a table's ``parts``."""
        return [f"{self.out_dir}/{part.folder}" for part in self.parts(table)]

    def last_commit(self, table: str) -> int:
        """Return the ``commit`` of a table's latest rows, or 0 if no job has written to it."""
        return max((part.commit for part in self.parts(table)), default=0)

    def commits_in(self, table: str) -> set[int]:
        """Return the commit numbers of a table's parts, plus 0 if it still includes its input table."""
        parts = self.parts(table)
        has_input = table in SCHEMAS and all(part.mode != "replace" for part in parts)
        return {part.commit for part in parts} | ({0} if has_input else set())

    def only_grew_since(self, table: str, commit: int) -> bool:
        """Return whether the table has been append-only since ``commit``, with no updates, deletes or rewrites."""
        return all(
            part.mode == "append" and not part.merges
            for part in self.parts(table)
            if part.commit > commit
        )

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker committed with a transaction's writes, such as a stream's last batch ID."""
        return self._manifest.marks.get(name, default)

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table."""
        if not self.was_written(table):
            return read_table(self.spark, self.data_dir, table)
        return self.read_with_commits(table).drop(COMMIT_COLUMN)

    def read_with_commits(self, table: str) -> DataFrame:
        """Read the current snapshot of a table, with the ``commit`` that wrote each row (0 for input rows)."""
        parts = self.parts(table)
        if 0 in self.commits_in(table):
            input_df = read_table(self.spark, self.data_dir, table).withColumn(
                COMMIT_COLUMN, lit(0)
            )
            return self._with_changes(table, input_df, parts)
        return self._with_changes(table, self._read_parts(table, parts[:1]), parts[1:])

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a multi-table transaction that commits atomically when the block exits without error."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            transaction = Transaction(self, pool)
            yield transaction
            for future in transaction.writes:
                future.result()
        if transaction.tables or transaction.marks:
            self._commit(transaction.tables, transaction.marks)

    def save(self, table: str, df: DataFrame, **write_options: str) -> DataFrame:
        """Replace one table using ``Transaction.replace`` and return the written rows."""
        with self.transaction() as transaction:
            future = transaction.replace(table, df, **write_options)
        return future.result()

    def compact(self, table: str) -> None:
        """Rewrite a table's current snapshot into one self-contained directory that any Parquet reader can use."""
        self.save(table, self.read(table).hint("rebalance"))

    def merge_small_changes(
        self, table: str, changes_per_merge: int = CHANGES_PER_MERGE
    ) -> None:
        """Compact the latest ``changes_per_merge`` parts whenever they share a write mode, keys and compaction level.

        Compaction is tiered: compacted parts are merged only with others of the same level. Calling this after
        every micro-batch keeps the part count low without repeatedly rewriting entire tables.
        """
        while True:
            latest_parts = self.parts(table)[-changes_per_merge:]
            compaction_groups = {
                (part.mode, tuple(part.keys), part.merges) for part in latest_parts
            }
            if len(latest_parts) < changes_per_merge or len(compaction_groups) > 1:
                return
            merged_df = self._with_changes(
                table, self._read_parts(table, latest_parts[:1]), latest_parts[1:]
            )
            with self.transaction() as transaction:
                transaction.merge(
                    table, merged_df.drop(COMMIT_COLUMN).hint("rebalance"), latest_parts
                )

    def unused_folder(self, table: str) -> str:
        """Generate a unique directory path, relative to ``out_dir``, for a write in the next commit."""
        return f"{table}/{COMMIT_COLUMN}={self.commit_number + 1}/write={uuid.uuid4().hex[:12]}"

    def _read_parts(self, table: str, parts: Sequence[Part]) -> DataFrame:
        return _read_folders(self, table, self._manifest.tables[table], parts)

    def _with_changes(
        self, table: str, df: DataFrame, changes: Sequence[Part]
    ) -> DataFrame:
        """Merge on read: union ``df`` with later ``changes`` and drop rows superseded by a later upsert of their key."""
        if changes:
            df = df.unionByName(self._read_parts(table, changes))
        for keys in sorted(
            {tuple(part.keys) for part in changes if part.mode == "upsert"}
        ):
            upserts_df = self._read_parts(
                table, [part for part in changes if tuple(part.keys) == keys]
            )
            latest_commits_df = upserts_df.groupBy(*keys).agg(
                F.max(COMMIT_COLUMN).alias("newest_commit")
            )
            df = skew_join(df, broadcast_if_small(latest_commits_df), keys)
            df = df.filter(
                col(COMMIT_COLUMN) >= coalesce("newest_commit", lit(0))
            ).drop("newest_commit")
        return df

    def _newest_manifest(self) -> Manifest:
        if manifest.is_latest_manifest(self.spark, self.out_dir, self._manifest):
            return self._manifest
        return manifest.read_latest_manifest(self.spark, self.out_dir)

    def _commit(self, tables: dict[str, Table], marks: dict[str, Any]) -> None:
        latest_manifest = self._newest_manifest()
        for table in tables:
            if latest_manifest.tables.get(table) != self._manifest.tables.get(table):
                raise ConcurrentWriteError(f"{table} was changed by another job")
        next_manifest = Manifest(
            latest_manifest.commit + 1,
            latest_manifest.tables | tables,
            latest_manifest.marks | marks,
        )
        manifest.publish_manifest(self.spark, self.out_dir, next_manifest)
        self._manifest = next_manifest
        logger.info("commit %d changed %s", next_manifest.commit, ", ".join(tables))


class Transaction:
    """A set of writes that commit atomically, at most one per table.

    Writes are submitted immediately and run concurrently. Each returns a future of the written rows, read
    back from storage for use in downstream steps.
    """

    def __init__(self, store: Store, pool: ThreadPoolExecutor):
        self._store = store
        self._pool = pool
        self.writes: list[Future[DataFrame]] = []
        self.tables: dict[str, Table] = {}
        self.marks: dict[str, Any] = {}

    def append(self, table: str, df: DataFrame) -> Future[DataFrame]:
        """Append rows to a table."""
        return self._write(
            table, df, [*self._store.parts(table), self._new_part(table, "append")]
        )

    def upsert(
        self, table: str, df: DataFrame, keys: Sequence[str]
    ) -> Future[DataFrame]:
        """Upsert rows into a table, replacing all existing rows with the same ``keys``."""
        return self._write(
            table,
            df,
            [*self._store.parts(table), self._new_part(table, "upsert", keys)],
        )

    def overwrite(
        self, table: str, keys_df: DataFrame, df: DataFrame
    ) -> Future[DataFrame]:
        """Delete all rows matching ``keys_df``, even those with no replacement row, and insert ``df``.

        This is copy-on-write: the affected parts are rewritten as one, so unlike an upsert it adds no read overhead.
        The future resolves to all rows of the rewritten part.
        """
        parts, commits = self._store.parts(table), self._store.commits_in(table)
        if not commits:
            return self.append(table, df)
        key_split = split_by_keys(self._store.read_with_commits(table), keys_df)
        if all(part.mode != "upsert" for part in parts):
            commits = set(key_split.named.agg(collect_set(COMMIT_COLUMN)).first()[0])
        retained_df = key_split.others.filter(col(COMMIT_COLUMN).isin(commits)).drop(
            COMMIT_COLUMN
        )
        rewrites_base = 0 in commits or any(
            part.mode == "replace" and part.commit in commits for part in parts
        )
        rewritten_part = self._new_part(
            table, "replace" if rewrites_base else "append", merges=int(bool(commits))
        )
        unaffected_parts = [part for part in parts if part.commit not in commits]
        return self._write(
            table, retained_df.unionByName(df), [*unaffected_parts, rewritten_part]
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        folder_per: str | None = None,
        file_format: str = "parquet",
    ) -> Future[DataFrame]:
        """Replace the entire table with ``df``, optionally partitioned by the ``folder_per`` column."""
        return self._write(
            table,
            df,
            [self._new_part(table, "replace", folder_per=folder_per)],
            file_format,
        )

    def merge(
        self, table: str, df: DataFrame, latest_parts: Sequence[Part]
    ) -> Future[DataFrame]:
        """Replace ``latest_parts``, which must share a write mode, keys and compaction level, with the compacted ``df``."""
        merged_part = self._new_part(
            table,
            latest_parts[0].mode,
            latest_parts[0].keys,
            latest_parts[0].merges + 1,
        )
        return self._write(
            table, df, [*self._store.parts(table)[: -len(latest_parts)], merged_part]
        )

    def _new_part(
        self,
        table: str,
        mode: WriteMode,
        keys: Sequence[str] = (),
        merges: int = 0,
        folder_per: str | None = None,
    ) -> Part:
        folder = self._store.unused_folder(table)
        commit = self._store.commit_number + 1
        return Part(folder, commit, mode, list(keys), merges, folder_per)

    def _write(
        self, table: str, df: DataFrame, parts: list[Part], file_format: str = "parquet"
    ) -> Future[DataFrame]:
        """Stage ``parts`` as the table's new part list and asynchronously write ``df`` to the last one."""
        if table in self.tables:
            raise ValueError(f"{table} is already written in this transaction")
        self.tables[table] = Table(file_format, dict(df.dtypes), parts)
        path = f"{self._store.out_dir}/{parts[-1].folder}"

        @inheritable_thread_target(self._store.spark)
        def write_part() -> DataFrame:
            df.write.save(
                path,
                format=file_format,
                partitionBy=parts[-1].folder_per,
                **_WRITE_OPTIONS[file_format],
            )
            return _read_folders(
                self._store, table, self.tables[table], parts[-1:]
            ).drop(COMMIT_COLUMN)

        self.writes.append(self._pool.submit(write_part))
        return self.writes[-1]


def _read_folders(
    store: Store, table_name: str, table: Table, parts: Sequence[Part]
) -> DataFrame:
    """Read ``parts`` in a single scan, deriving the ``commit`` column through partition discovery."""
    columns = table.columns | {COMMIT_COLUMN: "int", "write": "string"}
    df = store.spark.read.load(
        [f"{store.out_dir}/{part.folder}" for part in parts],
        format=table.file_format,
        schema=", ".join(
            f"`{column}` {spark_type}" for column, spark_type in columns.items()
        ),
        basePath=f"{store.out_dir}/{table_name}",
        **_READ_OPTIONS[table.file_format],
    )
    if table_name == "monthly_usage" and parts[0].folder_per == "month":
        # Derive usage_month from the partition column so filters on it can use partition pruning.
        df = df.withColumn("usage_month", utc_midnight(col("month").cast("date")))
    return df.selectExpr(
        *(
            f"`{column}`"
            for column in (*SCHEMAS.get(table_name, table.columns), COMMIT_COLUMN)
        )
    )


def partition_by_month(df: DataFrame) -> DataFrame:
    """Derive the ``folder_per="month"`` partition column from the ``usage_month`` date and rebalance for even file sizes."""
    return df.withColumn("month", col("usage_month").cast("string").substr(1, 7)).hint(
        "rebalance", "month"
    )

"""Read landed files from the ``<landing_dir>/<org_name>/`` directories or the ``landing_files`` table.

Both provide ``file_id``, ``org_name``, ``file_name``, ``landed_at`` and ``file_size``. A file in a directory is opened
only to compute its hash or read its records. It gets a new ID when its timestamp or size changes.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_set,
    element_at,
    expr,
    get,
    lit,
    size,
    split,
    xxhash64,
)

from roamledger.session import checkpointed
from roamledger.sources import folders
from roamledger.sources.csv_parts import open_folder_reports
from roamledger.sources.csv_reports import open_reports
from roamledger.sources.store import Store
from roamledger.sources.tables import stream_table

HASH_COLUMN = "sha_256_hash"

# Columns that identify a file in user-facing output.
FILE_IDENTITY_COLUMNS = ("file_id", "org_name", "file_name")

# Session config key for a regex that matches the file names of in-progress uploads.
UNFINISHED_NAMES_CONF = "spark.roamledger.landing.unfinishedNames"

_ARCHIVED_SIZE_EXPR = "coalesce(BIGINT(length(file_bytes)), 0) AS file_size"


def list_landed_files(store: Store, landing_dir: str | None) -> DataFrame:
    """List the files under ``landing_dir``, including empty ones, or read the ``landing_files`` table if it is unset.

    A file's ``org_name`` is the first directory in its path that matches a source name, falling back to the top-level one.
    """
    if not landing_dir:
        return store.read("landing_files").selectExpr("*", _ARCHIVED_SIZE_EXPR)
    source_names = store.read("feed_sources").agg(collect_set("org_name")).scalar()
    path_segments = split("path", "/")
    parent_dirs = F.slice(path_segments, 1, size(path_segments) - 1)
    files_df = folders.list_files(store.spark, landing_dir).withColumns(
        {
            "file_id": xxhash64("folder", "path", "landed_at", "file_size"),
            "org_name": coalesce(
                get(array_intersect(parent_dirs, source_names), 0),
                get(parent_dirs, 0),
                lit(""),
            ),
            "file_name": element_at(path_segments, -1),
        }
    )
    unfinished_pattern = store.spark.conf.get(UNFINISHED_NAMES_CONF, None)
    return checkpointed(
        files_df.filter(~col("file_name").rlike(unfinished_pattern))
        if unfinished_pattern
        else files_df
    )


def stream_archived_files(store: Store, files_per_batch: int | None) -> DataFrame:
    """Read the ``landing_files`` table as a stream."""
    return stream_table(
        store.spark, store.data_dir, "landing_files", files_per_batch
    ).selectExpr("*", _ARCHIVED_SIZE_EXPR)


def _hash_if_needed(file: dict) -> Iterator[tuple[str | None]]:
    yield (
        file.get("earlier_hash")
        or (
            folders.compute_sha256(file)
            if file["needed"] and file["file_size"]
            else None
        ),
    )


def with_hash(
    files_df: DataFrame,
    needs_hash: Column | None = None,
    known_hashes_df: DataFrame | None = None,
) -> DataFrame:
    """Add a ``sha_256_hash`` column with the content hash of each non-empty file.

    A file in a directory is opened only if it satisfies ``needs_hash`` and ``known_hashes_df`` has no hash for its ID.
    """
    if "file_bytes" in files_df.columns:
        return files_df.withColumn(
            HASH_COLUMN, expr("IF(file_size > 0, sha2(file_bytes, 256), NULL)")
        )
    flagged_df = files_df.withColumn(
        "needed", lit(True) if needs_hash is None else needs_hash
    )
    if known_hashes_df is not None:
        flagged_df = flagged_df.join(
            known_hashes_df.selectExpr("file_id", f"{HASH_COLUMN} AS earlier_hash"),
            "file_id",
            "left",
        )
    return folders.flat_map_files(
        flagged_df, _hash_if_needed, f"{HASH_COLUMN} string"
    ).select(*files_df.columns, HASH_COLUMN)


def open_landed_reports(files_df: DataFrame) -> DataFrame:
    """Open landed files as reports (see ``open_reports``). Each row must include its source's ``skip_rows``."""
    return (
        open_reports(files_df)
        if "file_bytes" in files_df.columns
        else open_folder_reports(files_df)
    )

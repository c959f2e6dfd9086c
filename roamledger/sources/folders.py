"""List, hash and read the files under a folder in Spark tasks.

Spark's built-in file sources skip empty files and names that start with ``.`` or ``_``, and fail on files above
2 GB. These functions use Arrow's file systems instead. A folder is a URI such as ``s3://`` or ``hdfs://``, or a path
mounted on every executor. A file is identified by the ``folder`` and ``path`` columns.
"""

import hashlib
import io
import os
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roamledger.scaling import dealt_out
from roamledger.session import distribute_package

_BUFFER_BYTES = 1024**2
_BATCH_BYTES = 16 * 1024**2
_BATCH_ROWS = 10_000


@cache
def _resolve_path(folder: str) -> tuple[fs.FileSystem, str]:
    return (
        (fs.LocalFileSystem(), folder)
        if folder.startswith("/")
        else fs.FileSystem.from_uri(folder)
    )


def open_file(file: dict) -> io.BufferedIOBase:
    """Open a file as a binary stream. A missing or inaccessible file reads as empty, like a failed download."""
    file_system, root = _resolve_path(file["folder"])
    try:
        return io.BufferedReader(
            file_system.open_input_file(f"{root}/{file['path']}"), _BUFFER_BYTES
        )
    except (FileNotFoundError, PermissionError):
        return io.BytesIO()


def flat_map_files(
    files: DataFrame, func: Callable[[dict], Iterator[tuple]], added_ddl: str
) -> DataFrame:
    """Repartition ``files`` and flat-map each row with ``func``, appending its output as the ``added_ddl`` columns."""
    distribute_package(files.sparkSession)
    added_schema = StructType.fromDDL(added_ddl)
    schema = StructType([*files.schema, *added_schema])
    arrow_types = to_arrow_schema(added_schema).types

    def build_output_batch(
        batch: pa.RecordBatch, results: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *values = zip(*results)
        return pa.record_batch(
            [
                *batch.take(list(row_indices)).columns,
                *map(pa.array, values, arrow_types),
            ],
            names=schema.names,
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for row_index, file in enumerate(batch.to_pylist()):
                for values in func(file):
                    results.append((row_index, *values))
                    buffered_bytes += sum(
                        len(value) for value in values if isinstance(value, bytes)
                    )
                    if buffered_bytes >= _BATCH_BYTES or len(results) >= _BATCH_ROWS:
                        yield build_output_batch(batch, results)
                        results, buffered_bytes = [], 0
            if results:
                yield build_output_batch(batch, results)

    return dealt_out(files, *files.columns).mapInArrow(process_batches, schema)


def _walk_files(top: dict) -> Iterator[tuple]:
    file_system, root = _resolve_path(top["folder"])
    selector = fs.FileSelector(
        top["top"], recursive=top["top"] != root, allow_not_found=True
    )
    for entry in file_system.get_file_info(selector):
        if entry.is_file:
            yield entry.path.removeprefix(
                f"{root}/"
            ), entry.mtime_ns // 1_000, entry.size


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under ``folder`` with ``landed_at`` (modification time) and ``file_size``. No content is read."""
    folder = str(folder).rstrip("/") if ":/" in str(folder) else os.path.abspath(folder)
    file_system, root = _resolve_path(folder)
    entries = file_system.get_file_info(fs.FileSelector(root))
    top_dirs = [
        root,
        *(entry.path for entry in entries if entry.type == fs.FileType.Directory),
    ]
    dirs_df = spark.createDataFrame(
        pa.table({"folder": [folder] * len(top_dirs), "top": top_dirs})
    )
    return flat_map_files(
        dirs_df, _walk_files, "path string, landed_at timestamp, file_size bigint"
    ).drop("top")


def compute_sha256(file: dict) -> str | None:
    """Return a file's SHA-256 hex digest, or None if it is empty. Reads in chunks to support files of any size."""
    digest = hashlib.sha256()
    with open_file(file) as stream:
        while chunk := stream.read(_BUFFER_BYTES):
            digest.update(chunk)
        return digest.hexdigest() if stream.tell() else None

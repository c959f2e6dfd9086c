"""Commit manifests, which list the directories of each output table. Writing a new manifest publishes a change."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from dataclasses import asdict, dataclass, field
from typing import Any, Literal

from pyspark.sql import SparkSession

WriteMode = Literal["replace", "append", "upsert"]


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits a conflicting change first. Nothing was committed, so it is safe to retry."""


@dataclass(frozen=True)
class Part:
    """One data directory of a table. ``keys`` are its upsert keys; ``merges`` counts how often its rows were compacted."""

    folder: str
    commit: int
    mode: WriteMode
    keys: list[str]
    merges: int = 0
    folder_per: str | None = None


@dataclass(frozen=True)
class Table:
    """Output table metadata: the Spark type of each column, and the table's parts from oldest to newest."""

    file_format: str
    columns: dict[str, str]
    parts: list[Part]


@dataclass(frozen=True)
class Manifest:
    """Snapshot of all output tables at one commit, plus the progress markers (``marks``) committed with the writes."""

    commit: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)


def _resolve_hadoop_path(
    spark: SparkSession, out_dir: str, file_name: str
) -> tuple[Any, Any]:
    """Return a file's Hadoop file system and path, so manifests can be stored anywhere Spark can write."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/_commits/{file_name}")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _manifest_file_name(commit: int) -> str:
    return f"{commit:010d}.json"


def is_latest_manifest(spark: SparkSession, out_dir: str, manifest: Manifest) -> bool:
    """Return whether ``manifest`` is the latest commit, without listing the directory."""
    file_system, next_path = _resolve_hadoop_path(
        spark, out_dir, _manifest_file_name(manifest.commit + 1)
    )
    return not file_system.exists(next_path)


def read_latest_manifest(spark: SparkSession, out_dir: str) -> Manifest:
    """Read the latest manifest, or return an empty one if there are no commits yet."""
    file_system, pattern = _resolve_hadoop_path(spark, out_dir, "*.json")
    files = file_system.globStatus(pattern)
    if not files:
        return Manifest()
    with closing(file_system.open(files[len(files) - 1].getPath())) as stream:
        payload = json.loads(bytes(stream.readAllBytes()))
    tables = {
        name: Table(
            table["file_format"],
            table["columns"],
            [Part(**part) for part in table["parts"]],
        )
        for name, table in payload["tables"].items()
    }
    return Manifest(payload["commit"], tables, payload["marks"])


def publish_manifest(spark: SparkSession, out_dir: str, manifest: Manifest) -> None:
    """Write a manifest to a temporary file, then rename it so readers never see a partial write."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, out_dir, f"{uuid.uuid4().hex}.draft"
    )
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(json.dumps(asdict(manifest), indent=1).encode())
    _, final_path = _resolve_hadoop_path(
        spark, out_dir, _manifest_file_name(manifest.commit)
    )
    if file_system.exists(final_path) or not file_system.rename(temp_path, final_path):
        raise ConcurrentWriteError(f"commit {manifest.commit} was taken by another job")

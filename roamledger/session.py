"""Spark session configuration, package distribution to executors, and shared storage for intermediate results."""

import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Mapping
from pathlib import Path
from threading import Lock

from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Makes variant parsing keep the last value of a duplicate JSON key, consistent with from_json.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# With Spark's default of 64 MB, the buffers between a task and its Python worker use about 200 MB off-heap.
SMALL_ARROW_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

_COMMON_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Size estimates from compressed files are unreliable, so the static threshold is lower than the runtime one.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    SMALL_ARROW_BATCHES[0]: SMALL_ARROW_BATCHES[1],
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load exceeds the default codegen cache of 100 classes; a stream would recompile them for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # The jobs add no JARs of their own, and a per-session class loader causes code to be compiled twice.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_CONF = {
    "spark.driver.host": "127.0.0.1",
    "spark.driver.bindAddress": "127.0.0.1",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}

# The streams accept arbitrarily late data, so their state must be able to grow beyond the executor heap.
_CLUSTER_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_distribution_lock = Lock()


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the job defaults and ``conf_overrides``. Omit ``master`` under ``spark-submit``."""
    is_local = master is not None and master.startswith("local")
    conf = {
        **_COMMON_CONF,
        **(_LOCAL_CONF if is_local else _CLUSTER_CONF),
        **(conf_overrides or {}),
    }
    builder = SparkSession.builder.appName("roamledger").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors' Python workers once per application, so it need not be installed there."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    with _distribution_lock:
        if context in _contexts_with_package or not package_dir.is_dir():
            return
        archive_path = Path(
            tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()),
            f"{package_dir.name}-code.zip",
        )
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        context.addPyFile(str(archive_path))
        _contexts_with_package.add(context)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder; on a cluster that would lose data.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    if not shared_dir:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="roamledger-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/roamledger-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def save_with_metrics(
    rows: DataFrame,
    *aggregates: str,
    save: Callable[[DataFrame], DataFrame] = checkpointed,
) -> tuple:
    """Persist ``rows`` with ``save`` and return the result, row count and SQL ``aggregates``, all in one pass."""
    observation = Observation()
    metrics = (
        expr(aggregate).alias(f"_{index}")
        for index, aggregate in enumerate(("count(*)", *aggregates))
    )
    return save(rows.observe(observation, *metrics)), *observation.get.values()


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Unlike ``checkpointed``, this gives accurate size statistics and column pruning.

    A checkpoint inherits the size estimate of its plan. In a loop, every self-join squares that estimate,
    until computing it takes longer than the job itself.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

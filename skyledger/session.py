"""Spark session setup, and accessors for the settings that jobs read from any session."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
ROWS_PER_TASK = "spark.skyledger.rowsPerTask"
TOPIC_PARTITIONS = "spark.skyledger.topicPartitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_LOCK = Lock()

# These settings only improve performance and cleanup in long runs; they do not affect results.
_RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    STATE_STORE: _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, the default streaming checkpoint file manager spawns several processes per file.
_LOCAL_MODE_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    local_config = _LOCAL_MODE_CONFIG if _is_local(master or "") else {}
    builder = SparkSession.builder.appName("skyledger").config(
        map={**_RECOMMENDED_CONFIG, **local_config, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task may process for one key before that key is split."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def topic_partitions(spark: SparkSession) -> int:
    """Return the number of partitions per output topic. This does not limit job parallelism."""
    return int(spark.conf.get(TOPIC_PARTITIONS, "8"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder for intermediate data, which must survive executor loss.

    Falls back to a temporary folder in local mode only.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="skyledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique, unused path inside the shared folder."""
    return f"{shared_folder(spark)}/skyledger-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this block, unless a provider is already configured."""
    with _STATE_STORE_LOCK:
        if spark.conf.get(STATE_STORE, None):
            yield
            return
        spark.conf.set(STATE_STORE, _ROCKSDB)
        try:
            yield
        finally:
            spark.conf.unset(STATE_STORE)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run Spark actions concurrently in the caller's job group and context, and return their results."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(master: str) -> bool:
    return master.split("[")[0] == "local"

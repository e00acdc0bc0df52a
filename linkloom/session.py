"""SparkSession setup, tuning settings and partition sizing."""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

HOT_KEY_ROWS = "spark.linkloom.hotKeyRows"
BROADCAST_BYTES = "spark.linkloom.broadcastBytes"
LOOKUP_BYTES = "spark.linkloom.lookupBytes"
LONG_COLUMN_CELLS = "spark.linkloom.longColumnCells"
BLOCK_TERMS = "spark.linkloom.blockTerms"
BUCKET_ROWS = "spark.linkloom.bucketRows"
HUB_LINKS = "spark.linkloom.hubLinks"
PASS_PATHS = "spark.linkloom.passPaths"
CODE_BITS = "spark.linkloom.codeBits"
# When disabled, identical stages share generated code, so it is compiled and JIT-warmed only once.
CODEGEN_ID_IN_CLASS_NAME = "spark.sql.codegen.useIdInClassName"
# When enabled, a write deletes its shuffle files on completion instead of waiting for JVM garbage collection.
SHUFFLE_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_CHANGELOG = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# These settings select execution strategies; they do not affect exact results.
SETTING_DEFAULTS = {
    HOT_KEY_ROWS: 100_000,
    BROADCAST_BYTES: 160_000_000,
    LOOKUP_BYTES: 32_000_000,
    LONG_COLUMN_CELLS: 256,
    BLOCK_TERMS: 16_000_000,
    BUCKET_ROWS: 250_000,
    HUB_LINKS: 64,
    PASS_PATHS: 150_000_000,
    CODE_BITS: 63,
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    CODEGEN_ID_IN_CLASS_NAME: "false",
    # Use RocksDB because streaming state holds every product seen and outgrows the JVM heap.
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    STATE_CHANGELOG: "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 4_000_000
MAX_PARTITIONS = 200_000
# Above this many bytes per core, Spark splits the input files automatically.
SPLIT_BYTES = 8_000_000

_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = threading.Lock()


def build_session(
    app_name: str = "linkloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library tuning setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(SETTING_DEFAULTS[name])))


def use_session_default(spark: SparkSession, name: str) -> AbstractContextManager[None]:
    """Apply one of ``SESSION_DEFAULTS`` within the context, unless the session already sets it."""
    return _temporary_conf_default(spark, name, SESSION_DEFAULTS[name])


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each write within the context, unless the session already configures it."""
    return _temporary_conf_default(spark, SHUFFLE_FILE_CLEANUP, "true")


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, name: str, value: str
) -> Iterator[None]:
    """Temporarily set a config if unset. Contexts may overlap across threads; the last to exit unsets it."""
    key = spark, name
    with _conf_lock:
        should_apply = key in _conf_ref_counts or spark.conf.get(name, None) is None
        if should_apply:
            spark.conf.set(name, value)
            _conf_ref_counts[key] += 1
    try:
        yield
    finally:
        if should_apply:
            with _conf_lock:
                _conf_ref_counts[key] -= 1
                if not _conf_ref_counts[key]:
                    del _conf_ref_counts[key]
                    spark.conf.unset(name)


def partitions_for(spark: SparkSession, num_rows: float) -> int:
    """Choose a partition count for ``num_rows`` rows that avoids undersized and oversized tasks."""
    cores = spark.sparkContext.defaultParallelism
    full_wave_tasks = cores * math.ceil(num_rows / MAX_TASK_ROWS / cores)
    return max(
        1, min(math.ceil(num_rows / MIN_TASK_ROWS), full_wave_tasks, MAX_PARTITIONS)
    )


def aligned_partitions(spark: SparkSession, num_rows: float) -> int:
    """Choose a partition count like ``partitions_for``, preferring ``spark.sql.shuffle.partitions`` if it is close.

    A table with that many partitions can be joined to an aggregation result without an extra shuffle.
    """
    target = partitions_for(spark, num_rows)
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return configured if target / 2 <= configured <= target * 8 else target


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which Spark uses to choose automatic broadcast joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_for_parallelism(
    df: DataFrame, min_task_bytes: int, source: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` ahead of expensive per-row work if too few input files would leave cores idle.

    Each task gets at least ``min_task_bytes`` of input. The input files are those of ``source``, if provided.
    """
    source = df if source is None else source
    if source.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(source)
    num_tasks = min(cores, size // min_task_bytes)
    return (
        df.repartition(num_tasks)
        if size < cores * SPLIT_BYTES and 0 < len(source.inputFiles()) < num_tasks
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]

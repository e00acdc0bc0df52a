"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage, protects it against executor loss, and gives Spark
accurate size statistics, so that only small tables are broadcast.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.sources import folders
from linkloom.sources.writers import write_parquet

CHECKPOINT_DIR = "spark.checkpoint.dir"

_owned_scratch_dirs: set[str] = set()
_intermediate_dirs: ContextVar[list[str]] = ContextVar("helper_folders")
_root_lock = threading.Lock()


@dataclass(frozen=True)
class StoredTable:
    """A materialized table and the metrics observed while writing it."""

    frame: DataFrame
    metrics: Mapping[str, Any]
    path: str | None = None

    @property
    def rows(self) -> int:
        return self.metrics["rows"]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    with _root_lock:
        root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
        if root:
            return root.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="linkloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(Path(temp_dir).as_uri())
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root and register it for cleanup."""
    path = f"{get_scratch_root(spark)}/linkloom/{prefix}-{uuid.uuid4().hex}"
    _owned_scratch_dirs.add(path)
    _intermediate_dirs.get([]).append(path)
    return path


def store(frame: DataFrame, path: str, **metrics: Column) -> StoredTable:
    """Write ``frame`` to ``path``, collecting its row count and ``metrics`` in the same pass."""
    observed_df, observation = _observe(frame, metrics)
    write_parquet(observed_df, path, claim=path not in _owned_scratch_dirs)
    return StoredTable(
        frame.sparkSession.read.schema(frame.schema).parquet(path),
        observation.get,
        path,
    )


def materialize(frame: DataFrame, **metrics: Column) -> StoredTable:
    """Write ``frame`` to a new scratch path using ``store``."""
    return store(frame, scratch_path(frame.sparkSession, "table"), **metrics)


def checkpoint(
    frame: DataFrame, free_shuffles: bool = False, **metrics: Column
) -> StoredTable:
    """Checkpoint ``frame``, a cheaper alternative to ``materialize`` for vectors passed between iterations.

    Spark does not get the table's actual size. With ``free_shuffles``, upstream shuffle files are
    deleted immediately instead of waiting for JVM garbage collection.
    """
    sc = frame.sparkSession.sparkContext
    root = get_scratch_root(frame.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    observed_df, observation = _observe(frame, metrics)
    checkpointed_df = observed_df.checkpoint()
    if free_shuffles:
        observed_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    _owned_scratch_dirs.add(path)
    return StoredTable(checkpointed_df, observation.get, path)


@contextmanager
def short_lived(build: Callable[[], DataFrame]) -> Iterator[DataFrame]:
    """Yield the result of ``build``, then delete the intermediate scratch tables it created."""
    intermediate_paths: list[str] = []
    token = _intermediate_dirs.set(intermediate_paths)
    try:
        frame = build()
    finally:
        _intermediate_dirs.reset(token)
    yield frame
    for path in intermediate_paths:
        _remove_if_owned(frame.sparkSession, path)


def discard(*tables: StoredTable) -> None:
    """Delete scratch tables that are no longer needed. Tables stored elsewhere are kept."""
    for table in tables:
        _remove_if_owned(table.frame.sparkSession, table.path)


def release_scratch(spark: SparkSession) -> None:
    """Delete all scratch directories owned by this process, invalidating any DataFrames that read them."""
    for path in list(_owned_scratch_dirs):
        _remove_if_owned(spark, path)


def _observe(
    frame: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = (
        expr.alias(name) for name, expr in {"rows": count("*"), **metrics}.items()
    )
    return frame.observe(observation, *metric_exprs), observation


def _remove_if_owned(spark: SparkSession, path: str) -> None:
    if path in _owned_scratch_dirs:
        _owned_scratch_dirs.remove(path)
        folders.remove(spark, path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

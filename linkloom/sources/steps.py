"""Step storage for iterative algorithms: temporary scratch storage, or durable storage for resumable runs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkloom.sources import folders
from linkloom.sources.scratch import (
    StoredTable,
    checkpoint,
    materialize,
    short_lived,
    store,
)

STEP_METADATA_FILE = "_step.json"
STEPS_PER_PLAN = 7


def batch_steps(step_count: int, steps_per_plan: int = STEPS_PER_PLAN) -> list[range]:
    """Split steps 1 to ``step_count`` into batches that each run as one query plan and are materialized once."""
    steps = range(1, step_count + 1)
    return [
        steps[start : start + steps_per_plan]
        for start in range(0, step_count, steps_per_plan)
    ]


class StepStore(Protocol):
    """Persists the result of ``build`` as step ``name``, collects its metrics, and releases intermediate tables."""

    def __call__(
        self, name: str, build: Callable[[], DataFrame], **metrics: Column
    ) -> StoredTable: ...


def scratch_steps(
    name: str, build: Callable[[], DataFrame], **metrics: Column
) -> StoredTable:
    """Materialize a step in scratch storage, for runs that do not need to resume."""
    with short_lived(build) as df:
        return materialize(df, **metrics)


def checkpoint_steps(
    name: str, build: Callable[[], DataFrame], **metrics: Column
) -> StoredTable:
    """Checkpoint a step, for runs that do not need to resume and pass only vectors between steps."""
    with short_lived(build) as df:
        return checkpoint(df, **metrics)


class DurableStepStore:
    """Persists steps under ``path`` so that a later run with the same ``parameters`` can resume from them.

    A step is complete only once its metadata file is written, which happens after its data.
    Each step's metadata references its parent step, and the first step's records the parameters.
    A step is therefore reused only if it ends an unbroken chain of completed steps from the same run.
    """

    def __init__(self, spark: SparkSession, path: str, parameters: Mapping[str, Any]):
        self._spark = spark
        self._path = path
        self._previous = json.dumps(parameters, sort_keys=True)

    def __call__(
        self, name: str, build: Callable[[], DataFrame], **metrics: Column
    ) -> StoredTable:
        path = f"{self._path}/{name}"
        metadata = folders.read_metadata(self._spark, f"{path}/{STEP_METADATA_FILE}")
        if metadata and metadata["built_on"] == self._previous:
            df = self._spark.read.schema(
                StructType.fromJson(metadata["schema"])
            ).parquet(path)
            table = StoredTable(df, metadata["metrics"], path)
        else:
            with short_lived(build) as df:
                table = store(df, path, **metrics)
            metadata = {
                "id": uuid.uuid4().hex,
                "built_on": self._previous,
                "metrics": table.metrics,
                "schema": table.frame.schema.jsonValue(),
            }
            folders.write_metadata(
                self._spark, f"{path}/{STEP_METADATA_FILE}", metadata
            )
        self._previous = metadata["id"]
        return table

"""Versioned tables, where each write creates a full new version alongside the previous one.

Readers use the latest completed version, so an interrupted write does not affect them.
Each table supports one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources import folders
from linkloom.sources.scratch import store

VERSION_COLUMN = "table_version"


def latest_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the path of the latest completed version, or None if there is none."""
    completed_versions = folders.list_completed_partitions(spark, path, VERSION_COLUMN)
    return (
        f"{path}/{VERSION_COLUMN}={completed_versions[-1]}"
        if completed_versions
        else None
    )


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table's next version and return the written rows."""
    next_version = (
        max(
            folders.list_completed_partitions(df.sparkSession, path, VERSION_COLUMN),
            default=0,
        )
        + 1
    )
    return store(df, f"{path}/{VERSION_COLUMN}={next_version}").frame

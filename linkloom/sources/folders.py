"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
PARQUET_MAGIC = int.from_bytes(b"PAR1", "big")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_completed_partitions(
    spark: SparkSession, base_dir: str, key: str, marker: str = SUCCESS_MARKER
) -> list[int]:
    """Return the sorted values ``n`` of all ``base_dir/key=n`` partitions with a file matching ``marker``."""
    fs, pattern = resolve_hadoop_path(spark, f"{base_dir}/{key}=*/{marker}")
    dir_names = (
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    )
    return sorted({int(dir_name.partition("=")[2]) for dir_name in dir_names})


def write_ownership_marker(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as library-owned with a sibling file. A marker for ``batch=7`` covers every ``batch`` partition."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(marker := _ownership_marker_path(hadoop_path)):
        fs.create(marker, True).close()


def is_replaceable(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is unused or contains the complete or partial output of a Spark write.

    An interrupted commit or overwrite can leave part files without any of Spark's markers.
    These count as partial output only if the path already has an ownership marker.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    if fs.getFileStatus(hadoop_path).isFile():
        return False
    if any(
        fs.exists(hadoop_path.suffix(f"/{name}"))
        for name in (SUCCESS_MARKER, "_temporary")
    ):
        return True
    is_owned = fs.exists(_ownership_marker_path(hadoop_path))
    file_iter = fs.listFiles(hadoop_path, True)
    while file_iter.hasNext():
        if not (
            is_owned
            and file_iter.next().getPath().getName().startswith(("part-", "_", "."))
        ):
            return False
    return True


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created in this run."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the first data file at ``path`` (a file, directory or glob pattern) is a Parquet file."""
    fs, pattern = resolve_hadoop_path(spark, path)
    for match in fs.globStatus(pattern) or []:
        root_length = len(match.getPath().toString())
        file_iter = fs.listFiles(match.getPath(), True)
        while file_iter.hasNext():
            status = file_iter.next()
            relative_path = status.getPath().toString()[root_length:]
            if (
                status.getLen() >= 8
                and "/_" not in relative_path
                and "/." not in relative_path
            ):
                stream = fs.open(status.getPath())
                try:
                    header_magic = stream.readInt()
                    stream.seek(status.getLen() - 4)
                    return header_magic == stream.readInt() == PARQUET_MAGIC
                finally:
                    stream.close()
    return False


def write_metadata(spark: SparkSession, path: str, metadata: dict[str, Any]) -> None:
    """Write ``metadata`` to a JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a file written by ``write_metadata``, returning None if it is missing or truncated."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _ownership_marker_path(hadoop_path):
    return hadoop_path.getParent().suffix(
        f"/.linkloom-{hadoop_path.getName().partition('=')[0]}"
    )

"""Test executor disk cleanup after a write completes."""

import time
from pathlib import Path

from linkloom.sources.scratch import materialize


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_materialize_removes_its_shuffle_files(spark):
    initial_files = list_shuffle_files(spark)
    table = materialize(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - initial_files and table.frame.count() == 1000

"""Tests for session settings, scratch storage, durable steps and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkloom.plans import upkeep
from linkloom.session import CODEGEN_ID_IN_CLASS_NAME, use_session_default
from linkloom.sources import schemas
from linkloom.sources.readers import read_records
from linkloom.sources.scratch import (
    CHECKPOINT_DIR,
    checkpoint,
    discard,
    materialize,
    get_scratch_root,
    store,
)
from linkloom.sources.steps import STEP_METADATA_FILE, DurableStepStore, scratch_steps
from linkloom.sources.versions import write_version
from tests.comparison import assert_same_rows
from tests.samples import (
    remove_metadata_files,
    make_scraped_record,
    write_rows,
    write_text,
)


def make_mock_session(master: str, conf: dict):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_root_requires_shared_directory_on_cluster():
    assert (
        get_scratch_root(make_mock_session("yarn", {CHECKPOINT_DIR: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_scratch_root(make_mock_session("yarn", {}))


def test_discard_deletes_only_scratch_tables(spark, tmp_path):
    scratch_table = materialize(spark.range(3), top=F.max("id"))
    durable_table = store(spark.range(3), f"{tmp_path}/kept")
    assert scratch_table.metrics == {"rows": 3, "top": 2}
    discard(scratch_table, durable_table)
    assert not Path(scratch_table.path.removeprefix("file:")).exists()
    assert durable_table.frame.count() == 3


def test_discard_deletes_checkpoint_files(spark):
    checkpointed = checkpoint(spark.range(3))
    assert any(Path(checkpointed.path.removeprefix("file:")).iterdir())
    discard(checkpointed)
    assert not Path(checkpointed.path.removeprefix("file:")).exists()


def test_checkpoint_is_readable_after_shuffle_cleanup(spark):
    checkpointed = checkpoint(
        spark.range(100).groupBy(col("id") % 2).count(), free_shuffles=True
    )
    assert_same_rows(checkpointed.frame, [(0, 50), (1, 50)])


def test_step_deletes_intermediate_tables_but_keeps_input(spark):
    source = materialize(spark.range(3))
    intermediates = []

    def build_step():
        intermediates.append(materialize(source.frame))
        return intermediates[0].frame

    assert scratch_steps("step", build_step).frame.count() == source.frame.count() == 3
    assert not Path(intermediates[0].path.removeprefix("file:")).exists()


@pytest.mark.parametrize("own, within", [(None, "false"), ("true", "true")])
def test_session_default_is_temporary_and_respects_explicit_config(spark, own, within):
    session = spark.newSession()
    session.conf.unset(CODEGEN_ID_IN_CLASS_NAME)
    if own:
        session.conf.set(CODEGEN_ID_IN_CLASS_NAME, own)
    with use_session_default(session, CODEGEN_ID_IN_CLASS_NAME):
        assert session.conf.get(CODEGEN_ID_IN_CLASS_NAME) == within
    assert session.conf.get(CODEGEN_ID_IN_CLASS_NAME, None) == own


@pytest.mark.parametrize("damage", ["note missing", "note cut off"])
def test_incomplete_step_and_downstream_steps_are_recomputed(spark, tmp_path, damage):
    def run_pipeline() -> list[str]:
        computed_steps = []
        step_store = DurableStepStore(spark, str(tmp_path), {"setting": 1})
        for name in "abc":
            assert (
                step_store(
                    name, lambda: computed_steps.append(name) or spark.range(4)
                ).frame.count()
                == 4
            )
        return computed_steps

    assert (run_pipeline(), run_pipeline()) == (["a", "b", "c"], [])
    metadata_path = tmp_path / "b" / STEP_METADATA_FILE
    metadata_path.with_name(f".{STEP_METADATA_FILE}.crc").unlink()
    if damage == "note missing":
        metadata_path.unlink()
    else:
        metadata_path.write_text(metadata_path.read_text()[:40])
    assert run_pipeline() == ["b", "c"]


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    write_version(spark.range(3), str(tmp_path))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('stopped on purpose')) AS id"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        write_version(failing_df, str(tmp_path))
    assert read_records(spark, str(tmp_path), "id bigint").count() == 3
    write_version(spark.range(5), str(tmp_path))
    assert read_records(spark, str(tmp_path), "id bigint").count() == 5


def test_uncommitted_part_files_are_overwritten_only_in_library_owned_tables(
    spark, tmp_path
):
    owned_path = tmp_path / "own"
    foreign_path = tmp_path / "foreign"
    for row_count in (3, 4):
        write_version(spark.range(row_count), str(owned_path))
    remove_metadata_files(owned_path / "table_version=2")
    assert read_records(spark, str(owned_path), "id bigint").count() == 3
    assert write_version(spark.range(5), str(owned_path)).count() == 5

    write_text(owned_path / "table_version=3" / "notes.txt", [("keep me",)])
    write_text(foreign_path / "table_version=1" / "part-0", [("keep me",)])
    for table_path in (owned_path, foreign_path):
        with pytest.raises(FileExistsError):
            write_version(spark.range(1), str(table_path))


def test_crawl_merge_is_idempotent(spark, tmp_path):
    crawl_records = [
        make_scraped_record(1, "a", price=None),
        make_scraped_record(2, "a", links=["b", "c", "unknown"]),
        make_scraped_record(3, "c", links=None),
    ]
    records_path = write_rows(tmp_path / "records", crawl_records, schemas.RECORDS)
    old_nodes_path = write_text(
        tmp_path / "old_nodes", [("a", "old"), ("a", "older"), ("b", "kept")]
    )
    old_edges_path = write_text(tmp_path / "old_edges", [("a", "a"), ("b", "a")])
    nodes_path = f"{tmp_path}/nodes"
    edges_path = f"{tmp_path}/edges"
    for _ in range(2):
        upkeep.merge_nodes(spark, records_path, nodes_path, old_nodes_path)
        upkeep.merge_edges(spark, records_path, nodes_path, edges_path, old_edges_path)
        assert_same_rows(
            read_records(spark, nodes_path, schemas.TITLES),
            [("a", "t"), ("b", "kept"), ("c", "t")],
        )
        assert_same_rows(
            read_records(spark, edges_path, schemas.EDGES),
            [("a", "b"), ("a", "c"), ("b", "a")],
        )

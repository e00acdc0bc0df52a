"""Tests for streaming jobs across restarts: late data, replayed batches, decrements and deletes."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, input_file_name, lit

from linkloom.session import BUCKET_ROWS, STATE_STORE
from linkloom.sources import schemas
from linkloom.sources.scratch import create_literal_df
from linkloom.streaming import links, products
from linkloom.streaming.sink import UpsertTable
from tests.comparison import assert_same_rows
from tests.samples import (
    remove_metadata_files,
    make_fetched_page,
    make_scraped_record,
    write_rows,
    write_text,
)

FOUR_DAYS_IN_MINUTES = 4 * 24 * 60


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds an input file and runs a job, simulating a mid-commit crash of its previous run."""

    def run_job(job, rows, schema=schemas.RECORDS) -> str:
        batch_id = len(list(tmp_path.glob("arrivals/*")))
        input_path = tmp_path / "arrivals" / str(batch_id)
        write_rows(input_path, rows, schema) if schema else write_text(input_path, rows)
        for filename in (f"{batch_id - 1}", f".{batch_id - 1}.crc") if batch_id else ():
            (tmp_path / "checkpoint" / "commits" / filename).unlink()
        remove_metadata_files(
            *tmp_path.glob(f"*/batch={batch_id - 1}") if batch_id % 2 else ()
        )
        job(spark, str(input_path.parent), str(tmp_path)).awaitTermination()
        return str(tmp_path)

    return run_job


def test_deduplication_keeps_earliest_record_when_it_arrives_late(spark, deliver):
    job = products.track_clean_products
    table = products.clean_products_table(
        spark,
        deliver(
            job,
            [
                make_scraped_record(5, "a"),
                make_scraped_record(6, None),
                make_scraped_record(1, "b", None),
            ],
        ),
    )
    assert_same_rows(table.read().select("asin", "item_seq"), [("a", 5), (None, 6)])
    deliver(
        job,
        [
            make_scraped_record(2, "a", minutes=-FOUR_DAYS_IN_MINUTES),
            make_scraped_record(6, None),
            make_scraped_record(9, "b", 0.0),
        ],
    )
    assert_same_rows(
        table.read().select("asin", "item_seq"), [("a", 2), (None, 6), ("b", 9)]
    )


def test_late_page_does_not_overwrite_newer_page(spark, deliver):
    job = products.track_latest_products
    deliver(
        job,
        [
            make_fetched_page(1, "a"),
            make_fetched_page(2, "b"),
            make_fetched_page(3, "c"),
        ],
        schemas.PAGES,
    )
    output_path = deliver(
        job,
        [
            make_fetched_page(4, "a", minutes=-FOUR_DAYS_IN_MINUTES),
            make_fetched_page(5, "b"),
            make_fetched_page(6, "c", "none", "", 9),
        ],
        schemas.PAGES,
    )
    latest_df = products.latest_products_table(spark, output_path).read()
    assert_same_rows(
        latest_df.select("asin", "fetch_id"), [("a", 1), ("b", 5), ("c", 3)]
    )


def test_progress_deduplicates_and_counts_late_rows_by_event_hour(spark, deliver):
    record = make_scraped_record(1, "a", links=["x", "x", "", None])
    deliver(
        products.track_progress,
        [
            record,
            record,
            make_scraped_record(2, None, None, None, FOUR_DAYS_IN_MINUTES),
        ],
    )
    output_path = deliver(
        products.track_progress, [record, make_scraped_record(3, "a", None, minutes=59)]
    )
    expected = [
        (datetime(2024, 3, 4, 22), 2, 1, 1, 2),
        (datetime(2024, 3, 8, 22), 1, 1, 0, 0),
    ]
    assert_same_rows(products.progress_table(spark, output_path).read(), expected)


def test_scraped_product_is_permanently_removed_from_frontier(spark, deliver):
    table = links.frontier_table(
        spark, deliver(links.track_frontier, [make_scraped_record(5, "a", links="bc")])
    )
    assert_same_rows(table.read().drop("url"), [("b", 5), ("c", 5)])
    deliver(links.track_frontier, [make_scraped_record(6, "b", None)])
    deliver(links.track_frontier, [make_scraped_record(1, "d", links="abc")])
    assert_same_rows(table.read().drop("url"), [("c", 1)])


def test_recrawl_retracts_stale_links(spark, deliver):
    job = links.track_in_links
    table = links.in_links_table(
        spark,
        deliver(
            job,
            [
                make_scraped_record(1, "a", links="xxy"),
                make_scraped_record(2, "b", links="x"),
            ],
        ),
    )
    assert_same_rows(table.read(), [("x", 2), ("y", 1)])
    deliver(
        job,
        [
            make_scraped_record(3, "a", links="z", minutes=5),
            make_scraped_record(4, "b", links="w", minutes=-5),
        ],
    )
    deliver(
        job,
        [
            make_scraped_record(5, "a", links=None, minutes=5),
            make_scraped_record(6, "b", None, "w", 9),
        ],
    )
    assert_same_rows(table.read(), [("x", 1)])


def test_edge_is_pending_until_target_is_crawled(spark, deliver):
    def make_feed_row(asin, targets):
        return (
            asin,
            "title",
            "",
            "",
            "",
            "",
            "{" + ",".join(f"({target})" for target in targets) + "}",
        )

    tables = links.graph_tables(
        spark,
        deliver(
            links.track_graph, [make_feed_row("a", "abc"), make_feed_row("", "a")], None
        ),
    )
    assert_same_rows(tables.edges.read(), [("a", "a")])
    assert_same_rows(tables.waiting.read(), [("a", "b"), ("a", "c")])
    deliver(links.track_graph, [make_feed_row("b", "a"), make_feed_row("a", "b")], None)
    assert_same_rows(tables.edges.read(), [("a", "a"), ("a", "b"), ("b", "a")])
    assert_same_rows(tables.waiting.read(), [("a", "c")])
    assert_same_rows(tables.nodes.read().select("asin"), [("a",), ("b",)])


def test_snapshots_and_uncommitted_batches_do_not_change_table_contents(
    spark, tmp_path
):
    table = UpsertTable(
        spark, str(tmp_path), "key string, n bigint", ["key"], snapshot_every=2
    )
    batches = [[("a", 1), ("b", 1)], [("a", 2), ("b", -1)], [("c", 5)]]
    for batch_id in (0, 1, 1, 2):
        table.add(
            create_literal_df(spark, batches[batch_id], "key string, n bigint"),
            batch_id,
        )
    table.upsert(table.read(), 4, deleted=lit(True))
    (tmp_path / "batch=4" / "_SUCCESS").unlink()

    assert_same_rows(table.read(), [("a", 3), ("c", 5)])
    scanned_dirs = {
        path.partition(str(tmp_path))[2].split("/")[1]
        for path in table.read().inputFiles()
    }
    assert scanned_dirs == {"snapshot=1", "batch=2"}
    assert_same_rows(table.read(before=1), batches[0])


def test_small_batch_reads_only_matching_buckets(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS, 1000)
    table = UpsertTable(session, str(tmp_path), "key bigint, n bigint", ["key"])
    table.add(session.range(30_000).selectExpr("id AS key", "1L AS n"), 0)
    (matching_file,) = (
        session.read.parquet(f"{tmp_path}/snapshot=0")
        .where("key = 7")
        .select(input_file_name())
        .first()
    )
    other_files = [
        part_file
        for part_file in tmp_path.rglob("part-*")
        if not matching_file.endswith(str(part_file))
    ]
    assert len(other_files) > 30
    for part_file in other_files:
        part_file.write_text("corrupted for the test, so that reading it would fail")

    deltas_df = create_literal_df(session, [(7, 2)], "key bigint, n bigint")
    table.add(deltas_df, 1)
    assert_same_rows(table.lookup(deltas_df.select("key"), before=2), [(7, 3)])


def test_compaction_removes_old_directories_and_preserves_deletes(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key bigint", ["key"], snapshot_every=2)
    for batch_id in range(14):
        changes_df = create_literal_df(
            spark, [(batch_id,), (batch_id - 9,)], "key bigint"
        )
        table.upsert(changes_df, batch_id, deleted=col("key") < batch_id)
    assert_same_rows(table.read(), [(key,) for key in range(5, 14)])
    assert_same_rows(table.read(before=13), [(key,) for key in range(4, 13)])
    expected_dirs = {"snapshot=7", "snapshot=11", "snapshot=13", "batch=12", "batch=13"}
    assert {directory.name for directory in tmp_path.glob("*=*")} == expected_dirs


def test_state_store_defaults_to_rocksdb(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(STATE_STORE)
    write_rows(
        tmp_path / "arrivals" / "0", [make_scraped_record(1, "a")], schemas.RECORDS
    )
    products.track_clean_products(
        session, f"{tmp_path}/arrivals", str(tmp_path)
    ).awaitTermination()
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )

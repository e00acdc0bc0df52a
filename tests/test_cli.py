"""Test running jobs through the command-line interface."""

import pytest

from linkloom import cli
from linkloom.sources import schemas
from tests.comparison import assert_same_rows
from tests.samples import (
    TWO_CLIQUES,
    read_text,
    make_scraped_record,
    write_rows,
    write_text,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda *argv: cli.run(
        spark,
        cli.build_arg_parser().parse_args([*argv, "--output-path", f"{tmp_path}/out"]),
    )


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "-path" in capsys.readouterr().out


def test_export_accepts_fields_and_delimiter_options(run, tmp_path):
    records_path = write_rows(
        tmp_path / "records", [make_scraped_record(1, "a", 1e-5, "xy")], schemas.RECORDS
    )
    run(
        "export-records",
        "--records-path",
        records_path,
        "--fields",
        "product_links",
        "price",
        "--delimiter",
        ";",
    )
    assert read_text(tmp_path / "out" / "feed") == [["{(x),(y)};0.00001"]]


def test_frontier_is_written_in_discovery_order(run, tmp_path):
    records_path = write_rows(
        tmp_path / "records",
        [
            make_scraped_record(2, "a", links="bx"),
            make_scraped_record(1, "b", links="y"),
        ],
        schemas.RECORDS,
    )
    run("list-frontier", "--records-path", records_path, "--base-url", "u/")
    assert read_text(tmp_path / "out" / "urls") == [["u/y"], ["u/x"]]


def test_frontier_can_be_written_in_rank_order(run, tmp_path):
    records = [
        make_scraped_record(1, "a", links="xb"),
        make_scraped_record(2, "b", links="ya"),
        make_scraped_record(3, "c", links="yc"),
    ]
    records_path = write_rows(tmp_path / "records", records, schemas.RECORDS)
    run(
        "list-frontier", "--records-path", records_path, "--base-url", "u/", "--by-rank"
    )
    assert read_text(tmp_path / "out" / "urls") == [["u/y"], ["u/x"]]


def test_sampled_edges_can_be_symmetrized_in_place(run, tmp_path):
    run(
        "sample",
        "--edges-path",
        write_text(tmp_path / "edges", TWO_CLIQUES),
        "--size",
        "1",
        "--seed",
        "3",
    )
    [edge] = read_text(tmp_path / "out" / "edges")
    run("symmetrize", "--edges-path", f"{tmp_path}/out/edges")
    assert sorted(read_text(tmp_path / "out" / "edges")) == sorted([edge, edge[::-1]])


def test_validate_feed_accepts_or_quarantines_every_line(spark, run, tmp_path):
    # The invalid lines are synthetic test data.
    priced_lines = [("a", title, "", 1, "", "", "{(b)}") for title in "21"]
    lines = [("a", "unpriced", "", "", "", "", "{}"), *priced_lines, ("cut",)]
    run("validate-feed", "--feed-path", write_text(tmp_path / "feed", lines))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/records").select("title", "links"),
        [("2", ["b"])],
    )
    quarantined_rows = (
        spark.read.parquet(f"{tmp_path}/out/quarantine").orderBy("line_no").collect()
    )
    assert [row.reason for row in quarantined_rows] == [
        "missing_price",
        "repeated_asin",
        "field_count",
    ]

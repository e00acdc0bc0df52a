"""Tests for the nested text format and its readers and writers."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from linkloom.functions.formatting import format_line, format_plain_decimal
from linkloom.sources import schemas
from linkloom.sources.readers import read_delimited, read_lines, read_records
from linkloom.sources.scratch import create_literal_df
from linkloom.sources.writers import write_delimited, write_parquet
from tests.comparison import assert_same_rows
from tests.samples import read_text, write_rows, write_text


def test_format_line_serializes_deeply_nested_values(spark):
    df = spark.sql("""
        SELECT 'k' AS id, array('a', NULL, '') AS list, map('y', 2, 'x', 1) AS flat, string(NULL) AS missing,
               array(struct(1, array(map('k', struct('a\tb', 2.5D)))), NULL) AS deep, array_remove(array(1), 1) AS none
    """)
    line = df.select(format_line(df.schema)).first()[0]
    assert line.split("\t") == [
        "k",
        "{(a),(),()}",
        "[x#1,y#2]",
        "",
        "{(1,{([k#(a b,2.5)])}),(,)}",
        "{}",
    ]


def test_field_order_and_delimiter_are_configurable(spark, tmp_path):
    df = create_literal_df(
        spark, [("a|b", ["x", "y"], 3)], "id string, links array<string>, n int"
    )
    assert write_delimited(df, str(tmp_path), ["n", "links", "id"], "|") == 1
    result_df = read_delimited(
        spark, str(tmp_path), "n int, links array<string>, id string", "|"
    )
    assert_same_rows(result_df, [(3, ["x", "y"], "a b")])


@pytest.mark.parametrize("delimiter", ["", "\n", ","])
def test_rejects_ambiguous_delimiters(spark, delimiter):
    with pytest.raises(ValueError):
        format_line(
            create_literal_df(spark, [], schemas.FEED).schema, delimiter=delimiter
        )


def test_plain_decimal_uses_shortest_representation_without_exponent(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        15.0,
        12.99,
        1e7,
        1e-3,
        1e-4,
        -2.5e-7,
        2e23,
        1e23,
        5e-324,
        1.7976931348623157e308,
    ]
    values += [
        float(f"{rng.randrange(-10**9, 10**9)}e{rng.randrange(-30, 30)}")
        for _ in range(500)
    ]
    df = create_literal_df(spark, [(value,) for value in values], "value double")
    for value, formatted in df.select(
        "value", format_plain_decimal(col("value"))
    ).collect():
        expected = format(Decimal(repr(value)), "f")
        assert formatted == (expected if "." in expected else f"{expected}.0")


def test_doubles_round_trip_without_precision_loss(spark, tmp_path):
    rng = random.Random(2)
    values = [None, math.nan, math.inf, -math.inf, 5e-324]
    values += [rng.gauss() * 10 ** rng.randint(-99, 99) for _ in range(200)]
    rows = [(f" 0{i}", '"c', value) for i, value in enumerate(values)] + [
        (None, None, None)
    ]
    write_delimited(create_literal_df(spark, rows, schemas.MATRIX), str(tmp_path))
    assert_same_rows(
        read_records(spark, str(tmp_path), schemas.MATRIX), rows, tolerance=0
    )


def test_reader_tolerates_missing_extra_and_malformed_fields(spark, tmp_path):
    path = write_text(
        tmp_path / "nodes", [('"a', "", "m", "x", " 4.5 ", "7", "extra"), ("b",)]
    )
    expected = [('"a', None, "m", None, 4.5, 7), ("b", None, None, None, None, None)]
    assert_same_rows(read_records(spark, path, schemas.NODES), expected)


def test_large_array_is_read_without_truncation(spark, tmp_path):
    ids = [f"id{i}" for i in range(200_000)]
    path = write_text(tmp_path / "list", [("{(" + "),(".join(ids) + ")}",)])
    assert read_records(spark, path, "links array<string>").first().links == ids


def test_file_format_is_detected_from_content(spark, tmp_path):
    rows = [("PAR1", "b")]
    for path in (
        write_rows(tmp_path / "one" / "edges", rows, schemas.EDGES),
        write_text(tmp_path / "e.parquet", rows),
    ):
        assert_same_rows(read_records(spark, path, schemas.EDGES), rows)
    assert_same_rows(read_records(spark, f"{tmp_path}/on*", schemas.EDGES), rows)


def test_line_numbers_follow_file_and_line_order(spark, tmp_path):
    write_text(tmp_path / "b", [("fourth, and longer than the other file",)])
    write_text(tmp_path / "a", [("1st",), ("",), ("3rd",)])
    lines = read_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [line.line_text[:6] for line in lines] == ["1st", "", "3rd", "fourth"]


def test_writer_overwrites_only_previous_output(spark, tmp_path):
    write_delimited(spark.range(5), f"{tmp_path}/out")
    write_delimited(spark.range(1), f"{tmp_path}/out")
    assert read_text(tmp_path / "out") == [["0"]]

    unrelated_file = write_text(tmp_path / "other" / "notes.txt", [("keep me",)])
    for path in (unrelated_file, f"{tmp_path}/other", str(tmp_path)):
        with pytest.raises(FileExistsError):
            write_delimited(spark.range(1), path)
    assert (tmp_path / "other" / "notes.txt").read_text() == "keep me"


def test_writer_rejects_overwriting_its_input(spark, tmp_path):
    path = f"{tmp_path}/a table"
    write_parquet(spark.range(3), path)
    with pytest.raises(ValueError):
        write_parquet(spark.read.parquet(path).distinct(), path)
    assert spark.read.parquet(path).count() == 3

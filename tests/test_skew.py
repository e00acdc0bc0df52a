"""Salted joins match unsalted joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from linkloom.operators.rows import (
    REPEAT_BLOCK_SIZE,
    add_row_numbers,
    repeat_rows,
    top_n_per_group,
)
from linkloom.operators.skew import (
    SALT_COLUMN,
    fanout_join,
    find_hot_keys,
    lookup_join,
    measure_fanout,
)
from linkloom.sources.scratch import create_literal_df
from tests.comparison import assert_same_rows

SKEWED_KEYS = (
    ["hot"] * 40
    + [None] * 20
    + ["hot and unmatched"] * 10
    + ["cold", "cold", "unmatched"]
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_lookup_join_matches_unsalted_join(strained, how):
    skewed_df = create_literal_df(
        strained,
        [(key, i % 7) for i, key in enumerate(SKEWED_KEYS)],
        "key string, a int",
    )
    lookup_df = create_literal_df(
        strained,
        [("hot", 1), ("hot", 2), ("cold", 3), ("lone", 4), (None, 5)],
        "key string, b int",
    )
    assert find_hot_keys(skewed_df, "key")
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_fanout_join_salts_larger_side_per_key(strained):
    left_df = create_literal_df(
        strained, list(enumerate(SKEWED_KEYS)), "a int, key string"
    )
    right_df = create_literal_df(
        strained,
        list(enumerate(["hot"] * 3 + ["cold"] * 30 + [None])),
        "b int, key string",
    )
    fanout = measure_fanout(left_df, right_df, "key")
    assert (fanout.work, fanout.widest) == (53 + 33 + 180, 3)
    salt_left_by_key = {row[0]: row["_cut_left"] for row in fanout.hot.table.collect()}
    assert salt_left_by_key == {"hot": True, "hot and unmatched": True, "cold": False}
    assert_same_rows(
        fanout_join(left_df, right_df, "key"), left_df.join(right_df, "key")
    )


def test_salting_distributes_identical_rows_of_hot_key(spark):
    skewed_df = spark.range(0, 900_000, 1, 16).select(
        expr("if(id % 3 = 0, -1, id) AS key")
    )
    bucket_counts_df = (
        find_hot_keys(skewed_df, "key")
        .salt_left(skewed_df, "key")
        .groupBy("key", SALT_COLUMN)
        .count()
    )
    max_bucket_rows, total_rows = bucket_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert total_rows == 900_000 and max_bucket_rows < 100_000


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert not find_hot_keys(spark.range(900_000).selectExpr("id % 1000 AS key"), "key")


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = add_row_numbers(
        session.range(5000).selectExpr("id * 37 % 5000 AS value"), ["value"], "number"
    )
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(numbered_df, [(value, value + 1) for value in range(5000)])


def test_rows_are_repeated_across_blocks(spark):
    counts = [0, 1, REPEAT_BLOCK_SIZE, REPEAT_BLOCK_SIZE + 1, 3 * REPEAT_BLOCK_SIZE + 5]
    repeated_df = repeat_rows(
        create_literal_df(spark, [(n,) for n in counts], "n int"),
        col("n"),
        "copy",
        sum(counts),
    )
    summary_df = repeated_df.groupBy("n").agg(
        count("*"), count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    assert_same_rows(summary_df.collect(), [(n, n, n, 1, n) for n in counts if n])


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_n_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 3
    )
    assert "Partial" in top_n_df._jdf.queryExecution().executedPlan().toString()

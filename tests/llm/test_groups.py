"""Test connected components against brute-force verification of every pair in each bucket."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from linkloom.llm import groups
from linkloom.llm.tables import keep
from linkloom.sources.scratch import create_literal_df
from tests.comparison import to_sorted_rows
from tests.llm.samples import get_component_min_ids


def partition(labels) -> set[frozenset]:
    labels = dict(labels)
    return {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }


def test_long_chain_and_star_each_form_one_component(spark):
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1001, 1200)]
    components_df = groups.connected_components(
        create_literal_df(spark, edges, "a int, b int")
    ).frame
    assert partition(to_sorted_rows(components_df)) == {
        frozenset(range(401)),
        frozenset(range(1000, 1200)),
    }


@pytest.mark.parametrize("known", [0, 60])
def test_known_edges_and_tiling_do_not_change_components(spark, monkeypatch, known):
    monkeypatch.setattr(groups, "PART_LOAD", 4)
    rng = random.Random(3)
    nodes = rng.sample(range(300), 120)
    members = [
        (bucket, node)
        for node in nodes
        for bucket in {min(rng.randrange(8), 4) for _ in range(2)}
    ]
    edges = [
        (a, b)
        for (bucket_a, a), (bucket_b, b) in combinations(members, 2)
        if bucket_a == bucket_b and abs(a - b) <= 3
    ]

    def find_edges(tiles):
        pairs_df = groups.join_candidate_pairs(
            tiles, lambda left, right: F.abs(left - right) <= 3, "inner"
        )
        return pairs_df.selectExpr("one.node AS a", "other.node AS b")

    rows = [
        (node, [bucket for bucket, member in members if member == node], node, 1)
        for node in nodes
    ]
    items = keep(
        create_literal_df(
            spark, rows, "node int, buckets array<int>, sketch int, load int"
        ),
        members=count("*"),
    )
    components = groups.cluster_linked_items(
        items,
        create_literal_df(spark, rng.sample(edges, known), "a int, b int"),
        find_edges,
    )
    assert partition(to_sorted_rows(components.frame)) == partition(
        get_component_min_ids({n for edge in edges for n in edge}, edges)
    )

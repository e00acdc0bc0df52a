"""Test cluster numbering and cluster size statistics."""

from pathlib import Path

import numpy as np
import pytest

from linkloom.operators.cluster_reports import match_to_stored
from linkloom.operators.clusters import Clusters
from linkloom.queries.clustering import (
    mcl_cluster_stats,
    mcl_stored_steps,
    stored_cluster_stats,
)
from linkloom.queries.clustering_sql import LOAD_STORED_CLUSTERS
from linkloom.sources import schemas
from linkloom.sources.scratch import materialize, create_literal_df
from tests import dense_models
from tests.comparison import assert_is_quantile, assert_same_rows, run_sql
from tests.samples import TWO_CLIQUES, read_text, write_tables, write_text

TITLES = list(zip("12345678", "ABCDEFGH"))
CLIQUE_LINES = [
    ["1", "3", "{(1,A),(2,B),(3,C)}"],
    ["2", "5", "{(4,D),(5,E),(6,F),(7,G),(8,H)}"],
]
CLIQUE_NONZERO_COUNTS = [
    np.count_nonzero(flow)
    for flow in dense_models.compute_flow_matrices(TWO_CLIQUES, 6)[1:]
]


@pytest.fixture
def cliques(tmp_path):
    return write_text(tmp_path / "edges", TWO_CLIQUES), write_text(
        tmp_path / "nodes", TITLES
    )


def assert_clique_clusters(
    output_dir, expected_stats=("2", "3", "3", "3", "5", "5", "4.0")
):
    assert sorted(read_text(Path(output_dir, "clusters"))) == CLIQUE_LINES
    assert read_text(Path(output_dir, "stats")) == [list(expected_stats)]


def test_clusters_are_numbered_before_title_join_and_sized_after(spark):
    members = {"r1": "ab", "r3": "abc", "r2": "cba", "r4": "bcd"}
    matrix_df = create_literal_df(
        spark,
        [(row, col, 1.0) for row, cols in members.items() for col in cols],
        schemas.MATRIX,
    )
    nodes_df = create_literal_df(spark, [("a", "A"), ("b", None)], schemas.TITLES)
    expected = [
        (2, "r2", 2, "a", "A"),
        (2, "r2", 2, "b", None),
        (3, "r4", 1, "b", None),
    ]
    members = Clusters.of(matrix_df).titled(nodes_df).members()
    assert_same_rows(
        members.select("cluster_no", "attractor", "size", "asin", "title"), expected
    )


def test_cluster_stats_with_unequal_cluster_sizes(spark, tmp_path):
    flows = [
        (f"row{size}", f"p{member}", 1.0)
        for size in (2, 3, 4, 6, 9, 23)
        for member in range(size)
    ]
    nodes = [(f"p{member}", *[None] * 5) for member in range(1, 23)]
    data_dir = write_tables(tmp_path, {"flow_matrix": flows, "graph_nodes": nodes})
    assert_same_rows(mcl_cluster_stats(spark, data_dir), [(5, 8.0, 2, 3, 5, 8, 22)])


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_stored_cluster_stats_are_within_quantile_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sizes = run_sql(LOAD_STORED_CLUSTERS, data_dir)["size"].drop_null().to_pylist()
    stats = stored_cluster_stats(spark, data_dir).first()
    assert (stats.clusters, stats.min_size, stats.max_size) == (
        len(sizes),
        min(sizes),
        max(sizes),
    )
    for value, probability in ((stats.q25, 0.25), (stats.q50, 0.5), (stats.q75, 0.75)):
        assert_is_quantile(value, sizes, probability, error=0.01)


def test_empty_input_returns_zero_count_and_null_stats(spark, empty_tables):
    assert_same_rows(
        stored_cluster_stats(spark, empty_tables), [(0, None, None, None, None, None)]
    )

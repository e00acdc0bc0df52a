"""Test reports and scores on inputs small enough to verify by hand."""

from datetime import timedelta
from itertools import pairwise, product

import numpy as np
import pytest

from linkloom.operators import cluster_reports, graph_reports, matrix, pagerank, walks
from linkloom.operators.clusters import Clusters, parse_cluster_lines
from linkloom.operators.graph import Graph
from linkloom.queries import clustering, crawling, graphs, matrices, ranking
from linkloom.sources import schemas
from linkloom.sources.scratch import create_literal_df
from tests import dense_models
from tests.comparison import assert_same_rows
from tests.samples import START, TWO_CLIQUES, make_scraped_record, write_tables

MEMBERS = {"A": "abc", "B": "bcde", "C": "cba", "D": "cde", "E": "xyz", "F": "ab"}
EDGES = ["ab", "ab", "ba", "bc", "cc", "da", (None, "a")]
MAKERS = [("a", "M"), ("a", "N"), ("b", "M"), ("c", "N"), ("z", None), (None, "M")]


@pytest.fixture(scope="module")
def clusters(spark) -> Clusters:
    return Clusters.of(
        create_literal_df(
            spark,
            [(row, col, 1.0) for row in MEMBERS for col in MEMBERS[row]],
            schemas.MATRIX,
        )
    )


@pytest.fixture
def ranks(spark):
    return create_literal_df(
        spark, list(zip("abcd", (0.1, 0.3, 0.3, 0.2))), "asin string, pagerank double"
    )


@pytest.fixture
def edges(spark):
    return create_literal_df(spark, EDGES, schemas.EDGES)


@pytest.fixture
def nodes(spark):
    return create_literal_df(spark, MAKERS, "asin string, maker string")


@pytest.fixture
def clique_tables(tmp_path) -> str:
    return write_tables(tmp_path, {"graph_edges": TWO_CLIQUES})


def build_graph(spark, *links: str) -> Graph:
    return Graph.of(create_literal_df(spark, links, schemas.EDGES))


def compute_flows_until_converged(**settings) -> list[np.ndarray]:
    flows = dense_models.compute_flow_matrices(TWO_CLIQUES, 7, **settings)
    nonzero_counts = list(map(np.count_nonzero, flows))
    return flows[
        1 : 1
        + next(
            (
                step
                for step in range(3, 7)
                if nonzero_counts[step] < 1.05 * nonzero_counts[0]
            ),
            7,
        )
    ]


def test_leaders(clusters, ranks):
    expected = [("A", "b", 0.3, 0.7), ("B", "b", 0.3, 0.8), ("D", "c", 0.3, 0.5)]
    assert_same_rows(cluster_reports.leaders(clusters, ranks), expected)


def test_profiles(spark, clusters):
    rows = [
        ("a", "M", 10.0, 4.0, 1),
        ("b", "N", 20.0, 2.0, 3),
        ("b", "N", None, None, 9),
        ("d", None, 30.0, 5.0, 0),
    ]
    products_df = create_literal_df(
        spark,
        rows,
        "asin string, maker string, price double, rating double, raters int",
    )
    expected = [
        ("A", 3, 3, 15.0, 2.5, "N"),
        ("B", 4, 3, 25.0, 2.0, "N"),
        ("D", 3, 1, 30.0, None, None),
    ]
    assert_same_rows(
        cluster_reports.profiles(clusters, products_df),
        [*expected, ("E", 3, 0, None, None, None)],
    )


def test_link_quality(spark, clusters):
    links_df = create_literal_df(
        spark, ["ab", "ab", "bc", "cd", "ea", "xx"], schemas.EDGES
    )
    expected = [
        ("A", 3, 2, 1, 1, 2 / 6, 1 / 3),
        ("B", 4, 2, 1, 1, 2 / 12, 1 / 3),
        ("D", 3, 1, 1, 1, 1 / 6, 1 / 2),
    ]
    assert_same_rows(
        cluster_reports.link_quality(clusters, links_df),
        [*expected, ("E", 3, 0, 0, 0, 0.0, None)],
    )


def test_overlaps_and_most_similar_clusters(clusters):
    expected = [
        ("A", "B", 2, 2 / 5, False),
        ("A", "D", 1, 1 / 5, False),
        ("B", "D", 3, 3 / 4, True),
    ]
    assert_same_rows(cluster_reports.overlaps(clusters), expected)
    expected = [
        ("A", 1, "B", 2, 2 / 5),
        ("B", 1, "D", 3, 3 / 4),
        ("D", 1, "B", 3, 3 / 4),
    ]
    assert_same_rows(cluster_reports.most_similar_clusters(clusters, count=1), expected)


def test_modularity(spark):
    links = [("g", "g", 3), ("g", "h", 1), ("h", "h", 4)]
    result_df = cluster_reports.modularity(
        create_literal_df(
            spark, links, "src_group string, dst_group string, links bigint"
        )
    )
    assert_same_rows(
        result_df, [("g", 3, 4, 3, 3 / 8 - 12 / 64), ("h", 4, 4, 5, 4 / 8 - 20 / 64)]
    )


def test_match_to_stored_clusters(spark, clusters):
    lines = [
        (1, "7\t2\t{(a,t),(b,t)}"),
        (2, "8\t2\t{(b,t),(a,t)}"),
        (3, "9\t3\t{(d,),(e,),(q,),(q,)}"),
    ]
    stored_clusters = parse_cluster_lines(
        create_literal_df(spark, lines, schemas.LINES)
    )
    expected = [
        ("A", 1, 2, 2 / 3),
        ("B", 3, 2, 2 / 5),
        ("D", 3, 2, 2 / 4),
        ("E", None, 0, 0.0),
    ]
    assert_same_rows(
        cluster_reports.match_to_stored(clusters, stored_clusters), expected
    )


def test_integrity_report(edges, nodes):
    report = graph_reports.integrity_report(edges, nodes).first().asDict()
    assert report == {
        **dict.fromkeys(report, 1),
        "edge_rows": 7,
        "one_way_links": 2,
        "no_out_links": 0,
        "node_rows": 6,
    }


def test_vertex_degrees(edges):
    expected = [
        ("a", 2, 2, 1, 1.0),
        ("b", 2, 2, 1, 1.0),
        ("c", 2, 1, 0, 2 / 3),
        ("d", 0, 1, 0, None),
    ]
    assert_same_rows(graph_reports.vertex_degrees(edges), expected)


def test_maker_flows_and_top_ranked_products(edges, nodes, ranks):
    expected = [("M", "M", 3, 0.75), ("M", "N", 1, 0.25), ("N", "N", 1, 1.0)]
    assert_same_rows(graph_reports.maker_flows(edges, nodes), expected)
    expected = [("M", 1, "b", 0.3, 0.4), ("N", 1, "c", 0.3, 0.3)]
    assert_same_rows(
        graph_reports.top_ranked_per_maker(ranks, nodes, count=1), expected
    )


def test_rank_contributors(edges, ranks):
    expected = [("a", 1, "d", 4 / 7), ("a", 2, "b", 3 / 7), ("b", 1, "a", 1.0)]
    expected += [("c", 1, "c", 2 / 3), ("c", 2, "b", 1 / 3)]
    assert_same_rows(graph_reports.rank_contributors(Graph.of(edges), ranks), expected)


def test_personalized_ranks_teleport_from_dangling_vertices_to_seeds(spark):
    seeds_df = create_literal_df(spark, ["a"], "asin string")
    scores_df = walks.personalized_ranks(
        build_graph(spark, "ab", "ac", "ba"), seeds_df, damping=0.5, step_count=2
    )
    assert_same_rows(scores_df, [("a", 0.75), ("b", 0.125), ("c", 0.125)])


def test_hubs_and_authorities(spark):
    scores_df = walks.hubs_and_authorities(
        build_graph(spark, "ac", "bc", "bd"), passes=2
    )
    assert_same_rows(
        scores_df,
        [("a", 5 / 13, 0.0), ("b", 8 / 13, 0.0), ("c", 0.0, 5 / 8), ("d", 0.0, 3 / 8)],
    )


def test_star_graph_rank_deltas_halve_each_step_at_half_damping(spark):
    trace_df = pagerank.convergence_trace(
        build_graph(spark, "ha", "ah", "hb", "bh"), [0.5], step_count=3
    )
    assert_same_rows(
        trace_df,
        [(0.5, step, 3, 1.0, 1 / 3 / 2**step, step == 3) for step in (1, 2, 3)],
    )


def test_rank_and_link_changes_when_crawl_extends_cycle(spark, tmp_path):
    records = [
        make_scraped_record(1, "b", links="c"),
        make_scraped_record(2, "c", links="a"),
        make_scraped_record(3, "b", links="a"),
    ]
    data_dir = write_tables(
        tmp_path, {"graph_edges": ["ab", "ba"], "scraped_products": records}
    )
    expected = [
        ("a", 1 / 2, 1 / 3, 2 / 3),
        ("b", 1 / 2, 1 / 3, 2 / 3),
        ("c", None, 1 / 3, None),
    ]
    assert_same_rows(ranking.rank_changes_between_crawls(spark, data_dir), expected)
    assert_same_rows(
        graphs.link_changes_between_crawls(spark, data_dir),
        [("b", "c", "added"), ("b", "a", "removed")],
    )


def test_clustering_residuals(spark, clique_tables):
    expected = []
    for step, (prev_flow, flow) in enumerate(
        pairwise(dense_models.compute_flow_matrices(TWO_CLIQUES, 7)), 1
    ):
        residuals = np.abs(flow - prev_flow).max(axis=0).tolist()
        expected.append(
            (
                step,
                int(np.count_nonzero(flow)),
                8,
                max(residuals),
                sum(residuals) / 8,
                step >= 6,
            )
        )
    assert_same_rows(clustering.mcl_convergence_metrics(spark, clique_tables), expected)


def test_parameter_sweep(spark, clique_tables):
    expected = []
    for inflation, epsilon in product((1.5, 2.0), (0.01, 0.02)):
        flows = compute_flows_until_converged(inflation=inflation, epsilon=epsilon)
        sizes = {
            name: size
            for name, _, size in dense_models.get_cluster_members(
                TWO_CLIQUES, flows[-1]
            )
        }.values()
        expected.append(
            (
                inflation,
                epsilon,
                len(flows),
                len(sizes),
                sum(sizes) / len(sizes),
                max(sizes),
                8,
            )
        )
    assert_same_rows(clustering.mcl_parameter_sweep(spark, clique_tables), expected)


def test_regularized_clusters(spark, clique_tables):
    expected = dense_models.get_cluster_members(
        TWO_CLIQUES, compute_flows_until_converged(regularized=True)[-1]
    )
    assert_same_rows(
        clustering.regularized_markov_clusters(spark, clique_tables), expected
    )


def test_disconnected_group_cliques_form_separate_clusters(spark, tmp_path):
    flows = [
        (f"g{group}", f"{group}{member}", 1.0)
        for group in "12345678"
        for member in "xy"
    ]
    links = [(f"{a}x", f"{b}y") for a, b in [*TWO_CLIQUES[:-2], "11"]]
    data_dir = write_tables(tmp_path, {"flow_matrix": flows, "graph_edges": links})
    expected = [
        (f"g{clique[0]}", f"g{group}", len(clique))
        for clique in ("123", "45678")
        for group in clique
    ]
    assert_same_rows(clustering.clusters_of_groups(spark, data_dir), expected)


def test_adjacency_lists_and_pages(spark):
    matrix_df = create_literal_df(
        spark,
        [("a", "z", 3.0), ("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 4.0)],
        schemas.MATRIX,
    )
    expected = [
        ("x", [("a", 1.0), ("b", 4.0)]),
        ("y", [("a", 2.0)]),
        ("z", [("a", 3.0)]),
    ]
    assert_same_rows(matrix.adjacency_lists(matrix_df, "col"), expected)
    expected = [
        ("a", 1, [("x", 1.0), ("y", 2.0)]),
        ("a", 2, [("z", 3.0)]),
        ("b", 1, [("x", 4.0)]),
    ]
    assert_same_rows(matrix.adjacency_pages(matrix_df, "row", 2), expected)


def test_dense_products(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"embeddings": [(1, [1, 2], 7), (2, [3], 7), (3, [], None), (4, None, 8)]},
    )
    assert_same_rows(
        matrices.dense_dot_products(spark, data_dir),
        [(1, 1, 10.0), (1, 2, 2.0), (2, 1, 2.0), (2, 2, 4.0)],
    )
    assert_same_rows(
        matrices.dense_matrix_product(spark, data_dir),
        [(1, 7, 4.0), (2, 7, 6.0), (3, 7, 0.0)],
    )


def test_reverting_to_earlier_price_starts_new_period(spark, tmp_path):
    observations = [
        (9, 5.0, 0),
        (1, None, 1),
        (2, 5.0, 2),
        (2, 5.0, 2),
        (3, 0.0, 3),
        (4, 5.0, 3),
    ]
    records = [
        make_scraped_record(seq, "a", price, minutes=minutes)
        for seq, price, minutes in observations
    ] + [make_scraped_record(5, "b", 5.0)]
    changed_at = START + timedelta(minutes=3)
    expected = [
        ("a", 1, 5.0, START, changed_at, 2),
        ("a", 2, 0.0, changed_at, changed_at, 1),
        ("a", 3, 5.0, changed_at, None, 1),
    ]
    history_df = crawling.product_price_history(
        spark, write_tables(tmp_path, {"scraped_products": records})
    )
    assert_same_rows(history_df, [*expected, ("b", 1, 5.0, START, None, 1)])

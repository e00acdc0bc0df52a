"""Tests for shortest paths, components, k-cores and triangle counts on long chains and high-degree vertices."""

import random
from collections import defaultdict
from itertools import count, pairwise

import pytest

from linkloom.operators.cached_matrix import CachedMatrix
from linkloom.operators.components import connected_components
from linkloom.operators.cores import core_numbers
from linkloom.operators.distances import link_distances
from linkloom.operators.strong_components import find_rank_traps
from linkloom.operators.triangles import count_triangles
from linkloom.queries.graphs_sql import SELECT_EDGES
from linkloom.sources import schemas
from linkloom.sources.scratch import create_literal_df
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql


@pytest.fixture(params=["small_tables", "awkward_tables", "deep"])
def some_edges(request) -> list[tuple[str, str]]:
    if request.param != "deep":
        return to_sorted_rows(
            run_sql(SELECT_EDGES, request.getfixturevalue(request.param))
        )
    chain, cycle, triangle_chain, left, right = (
        [f"{prefix}{n}" for n in range(300)]
        for prefix in ("c", "r", "b", "left", "right")
    )
    ladder_edges = [
        *pairwise(left),
        *pairwise(right[::-1]),
        *zip(left, right),
        (right[100], left[100]),
    ]
    return [
        *pairwise(chain + triangle_chain),
        *pairwise(cycle + cycle[:1]),
        *zip(triangle_chain[2::3], triangle_chain[::3]),
        *ladder_edges,
        ("c9", "r0"),
    ]


def test_long_chain_is_single_component(spark):
    edges = [(f"c{i:04}", f"c{i + 1:04}") for i in range(1999)] + [
        ("z", "y"),
        ("self", "self"),
        ("half", None),
    ]
    extra_vertices_df = create_literal_df(
        spark, [("y",), ("alone",), ("alone",), (None,)], "asin string"
    )
    expected = [(f"c{i:04}", "c0000", 2000) for i in range(2000)]
    expected += [
        ("y", "y", 2),
        ("z", "y", 2),
        ("self", "self", 1),
        ("alone", "alone", 1),
    ]
    assert_same_rows(
        connected_components(
            create_literal_df(spark, edges, schemas.EDGES), extra_vertices_df
        ),
        expected,
    )


def test_components_across_partitions_match_set_union_reference(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    edges = [(f"v{rng.randrange(700)}", f"v{rng.randrange(700)}") for _ in range(450)]
    component_by_vertex = {vertex: {vertex} for edge in edges for vertex in edge}
    for src, dst in edges:
        merged = component_by_vertex[src] | component_by_vertex[dst]
        component_by_vertex.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        create_literal_df(session, edges, schemas.EDGES).repartition(8)
    )
    assert_same_rows(
        result_df,
        [(asin, min(ids), len(ids)) for asin, ids in component_by_vertex.items()],
    )


def test_wheel_graph_has_one_triangle_per_spoke(spark):
    num_spokes = 50_000
    edges_df = spark.range(num_spokes).selectExpr(
        f"stack(2, 'hub', string(id), string(id), string((id + 1) % {num_spokes})) AS (src, dst)"
    )
    histogram_df = (
        count_triangles(edges_df).groupBy("neighbours", "triangles", "cohesion").count()
    )
    assert_same_rows(
        histogram_df,
        [(3, 2, 2 / 3, num_spokes), (num_spokes, num_spokes, 2 / (num_spokes - 1), 1)],
    )


def test_distances_on_deep_graph_match_bfs_reference(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(600)] + [(i + 1, i) for i in range(200, 400)]
    edges += [(i, i + rng.randrange(-9, 9)) for i in rng.sample(range(10, 590), 60)] + [
        (-1, 5),
        (-2, -3),
        (-3, -2),
    ]
    depths, frontier = {}, {0, 1000}
    while frontier:
        depths.update(dict.fromkeys(frontier, max(depths.values(), default=-1) + 1))
        frontier = {dst for src, dst in edges if src in frontier} - depths.keys()
    assert max(depths.values()) > 400

    sources_df = create_literal_df(spark, [(0,), (1000,)], "asin int")
    assert_same_rows(
        link_distances(create_literal_df(spark, edges, "src int, dst int"), sources_df),
        list(depths.items()),
    )


def test_core_numbers_match_peeling_reference(spark, some_edges):
    adjacency, cores = defaultdict(set), {}
    for src, dst in some_edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    for k in count(1):
        while to_remove := [
            asin for asin, neighbours in adjacency.items() if len(neighbours) <= k
        ]:
            cores.update(dict.fromkeys(to_remove, k))
            adjacency = {
                asin: neighbours.difference(to_remove)
                for asin, neighbours in adjacency.items()
                if asin not in cores
            }
        if not adjacency:
            break
    assert_same_rows(
        core_numbers(create_literal_df(spark, some_edges, schemas.EDGES)),
        list(cores.items()),
    )


def test_rank_traps_match_brute_force_reachability(spark, some_edges):
    successors = {vertex: set() for edge in some_edges for vertex in edge}
    for src, dst in some_edges:
        successors[src].add(dst)
    reachable = {asin: set() for asin in successors}
    for asin, visited in reachable.items():
        frontier = {asin}
        while frontier:
            visited |= frontier
            frontier = {dst for src in frontier for dst in successors[src]} - visited
    expected = []
    for asin in successors:
        component = {other for other in reachable[asin] if asin in reachable[other]}
        edge_is_internal = [
            dst in component for src in component for dst in successors[src]
        ]
        expected.append(
            (
                asin,
                min(component),
                len(component),
                edge_is_internal.count(False),
                bool(edge_is_internal) and all(edge_is_internal),
            )
        )
    assert_same_rows(
        find_rank_traps(create_literal_df(spark, some_edges, schemas.EDGES)), expected
    )


def test_late_core_decreases_propagate_without_full_graph_passes(spark, monkeypatch):
    full_passes = []
    original_carry = CachedMatrix.carry
    monkeypatch.setattr("linkloom.operators.cores.EDGES_PER_LOCAL_STEP", 1)
    monkeypatch.setattr(
        CachedMatrix,
        "carry",
        lambda *args: full_passes.append(1) or original_carry(*args),
    )
    tail = [f"t{n}" for n in range(11)]
    cycle = ["a", "x", "y", "b"]
    edges = [(src, dst) for src in "abcd" for dst in "abcd"] + [
        *pairwise(cycle),
        *pairwise(["x", *tail]),
    ]
    expected = [
        (asin, core)
        for ids, core in (("abcd", 3), ("xy", 2), (tail, 1))
        for asin in ids
    ]
    assert_same_rows(
        core_numbers(create_literal_df(spark, edges, schemas.EDGES)), expected
    )
    assert len(full_passes) == 7


def test_rank_trap_detection_uses_integer_encoded_ids(spark, monkeypatch):
    id_types = set()
    original_carry = CachedMatrix.carry
    monkeypatch.setattr(
        CachedMatrix,
        "carry",
        lambda matrix, df: id_types.add(df.dtypes[0]) or original_carry(matrix, df),
    )
    result_df = find_rank_traps(
        create_literal_df(spark, [("a", "b"), ("b", "c"), ("c", "b")], schemas.EDGES)
    )
    assert_same_rows(
        result_df,
        [("a", "a", 1, 1, False), ("b", "b", 2, 0, True), ("c", "b", 2, 0, True)],
    )
    assert id_types == {("asin", "bigint")}

"""Multi-source shortest-path distances, without a depth limit.

Breadth-first search takes one shuffle per level, which suits the mostly shallow structure of a link
graph but not a chain of thousands of pages. Settled vertices and their edges are therefore pruned
once reprocessing them has cost as much as rebuilding the graph. In long-running searches, low-degree
vertices are also contracted and replaced with shortcut edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkloom.operators.cached_matrix import CachedMatrix
from linkloom.operators.graph import ENDPOINT_COLUMNS, Graph
from linkloom.operators.shrinking import contract_low_degree_vertices
from linkloom.operators.skew import lookup_join
from linkloom.sources.scratch import StoredTable, checkpoint, materialize
from linkloom.sources.steps import STEPS_PER_PLAN

PLANS_BEFORE_BYPASSING = 6


def link_distances(edges: DataFrame, start_ids: DataFrame) -> DataFrame:
    """Return the minimum hop count, ``depth``, from the distinct ``start_ids`` to each reachable id."""
    graph = Graph.of(edges.select(ENDPOINT_COLUMNS).where("src != dst"))
    visited = start_ids.selectExpr("asin", "0 AS depth", "true AS fresh")
    history = []
    plan_counter = count(1)
    while True:
        state, plan_no = _relax_distances(graph, visited, plan_counter)
        visited = state.frame
        min_frontier_depth = state.metrics["nearest_fresh"]
        if min_frontier_depth is None:
            break
        # All later candidate distances exceed the minimum frontier depth, so they cannot improve on these.
        is_settled = ~col("fresh") & (col("depth") <= min_frontier_depth)
        settled = visited.where(is_settled).drop("fresh")
        visited = visited.where(~is_settled)
        removed_edges = None
        graph = Graph.of(
            materialize(graph.with_ends(settled.select("asin"), "left_anti")).frame
        )
        if plan_no >= PLANS_BEFORE_BYPASSING:
            graph, removed_edges = contract_low_degree_vertices(
                graph, plan_no, protected=visited
            )
        history.append((settled, removed_edges))

    depths = visited.drop("fresh")
    for settled, removed_edges in reversed(history):
        if removed_edges is None:
            depths = depths.union(settled)
            continue
        candidates = lookup_join(
            removed_edges.where("dst_bypassed"),
            depths.withColumnRenamed("asin", "src"),
            "src",
        )
        contracted_depths = candidates.groupBy("dst").agg(
            expr("int(min(depth + weight))")
        )
        depths = materialize(
            reduce(DataFrame.union, (depths, contracted_depths, settled))
        ).frame
    return depths


def _relax_distances(
    graph: Graph, visited: DataFrame, plan_counter: Iterator[int]
) -> tuple[StoredTable, int]:
    """Relax the out-edges of the frontier (``fresh`` vertices) until it is empty or pruning is worthwhile.

    Return the last checkpointed state and its plan number.
    """
    ids = graph.vertices.select("asin").union(visited.select("asin"))
    rows_processed = 0
    candidate = expr("int(min(depth + weight)) AS offer")
    old = expr("min(if(weight IS NULL, depth, NULL)) AS old")
    with CachedMatrix(
        graph.adjacency_matrix(), graph.num_edges, graph.hot_sources, ids
    ) as adjacency:
        for plan_no in plan_counter:
            for _ in range(STEPS_PER_PLAN):
                depths = (
                    adjacency.carry(visited)
                    .where("fresh OR weight IS NULL")
                    .groupBy("asin")
                    .agg(candidate, old)
                )
                visited = depths.selectExpr(
                    "asin",
                    "least(offer, old) AS depth",
                    "NOT least(offer, old) <=> old AS fresh",
                )
            state = checkpoint(
                visited, nearest_fresh=expr("min(if(fresh, depth, NULL))")
            )
            visited, rows_processed, converged = (
                state.frame,
                rows_processed + state.rows,
                state.metrics["nearest_fresh"] is None,
            )
            if (
                converged
                or rows_processed >= graph.num_vertices
                or plan_no >= PLANS_BEFORE_BYPASSING
            ):
                break
    return state, plan_no

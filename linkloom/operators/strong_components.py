"""Strongly connected components and rank traps (components with no outgoing edges)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from linkloom.operators.cached_matrix import CachedMatrix
from linkloom.operators.graph import ENDPOINT_COLUMNS, Graph, complete_edges
from linkloom.operators.matrix import transpose
from linkloom.operators.shrinking import contract_low_degree_vertices
from linkloom.operators.skew import HotKeys, lookup_join
from linkloom.session import run_concurrently
from linkloom.sources.scratch import StoredTable, checkpoint, materialize
from linkloom.sources.steps import STEPS_PER_PLAN

# A unique priority value per vertex, lower for vertices with many paths through them.
PRIORITY_EXPR = "monotonically_increasing_id() - shiftleft(bigint(log2(1 + in_degree * double(out_degree))), 55)"
SLOW_SHRINK_RATIO = 0.9


def find_rank_traps(edges: DataFrame) -> DataFrame:
    """Return each vertex's strongly connected ``component`` with its ``size``, ``exits`` and ``trap`` flag.

    A component is identified by its smallest id, and ``exits`` counts its distinct outgoing edges.
    A trap has at least one internal edge but no exits, so rank that flows into it never leaves.
    """
    graph = Graph.of(
        materialize(complete_edges(edges).select(ENDPOINT_COLUMNS).distinct()).frame
    )
    encoded_labels = label_strong_components(graph.coded)
    labels = materialize(graph.codes.decode(encoded_labels, "asin")).frame
    edges_by_label = graph.coded.with_ends(encoded_labels).groupBy(
        col("src_label").alias("label")
    )
    exit_counts = edges_by_label.agg(expr("count_if(src_label != dst_label) AS exits"))
    components = labels.groupBy("label").agg(
        F.min("asin").alias("component"), count("*").alias("size")
    )
    with_stats = lookup_join(
        labels, components.join(exit_counts, "label", "left"), "label"
    )
    return with_stats.selectExpr(
        "asin",
        "component",
        "size",
        "coalesce(exits, 0) AS exits",
        "exits <=> 0 AS trap",
    )


def label_strong_components(graph: Graph) -> DataFrame:
    """Return each ``asin`` with a ``label`` that identifies its strongly connected component.

    Each pass propagates the minimum priority value forward and backward. A vertex that receives
    the same value in both directions is merged into the vertex with that value. Once a direction
    has converged, edges whose endpoints differ in it cannot be on a cycle and are dropped.
    Low-degree vertices are then contracted, which shortens long chains and cycles by a constant factor.
    """
    passes, max_batches = [], 1
    while True:
        merge_map, merged = _merge_vertices(graph, max_batches)
        contracted, removed_edges = (
            contract_low_degree_vertices(merged, seed=len(passes))
            if merged.num_edges
            else (merged, None)
        )
        passes.append((merge_map, removed_edges))
        if not contracted.num_edges:
            break
        max_batches *= (
            2 if contracted.num_edges > SLOW_SHRINK_RATIO * graph.num_edges else 1
        )
        graph = contracted

    labels = contracted.vertices.select(
        "asin", _make_component_label(len(passes), "asin")
    )
    for pass_number, (merge_map, removed_edges) in reversed(list(enumerate(passes))):
        if removed_edges is not None:
            labels = labels.union(
                _label_contracted_vertices(removed_edges, labels, pass_number)
            )
        joined = lookup_join(
            merge_map, labels.toDF("merged", "label"), "merged", "left"
        )
        label = coalesce("label", _make_component_label(pass_number, "merged")).alias(
            "label"
        )
        labels = materialize(joined.select("asin", label)).frame
    return labels


def _make_component_label(pass_number: int, vertex_col: str) -> Column:
    return struct(
        lit(pass_number).alias("pass"), col(vertex_col).alias("vertex")
    ).alias("label")


def _merge_vertices(graph: Graph, plans: int) -> tuple[DataFrame, Graph]:
    """Return the mapping from each vertex to its ``merged`` representative, and the graph of representatives."""
    priorities = materialize(
        graph.vertices.selectExpr("asin", f"{PRIORITY_EXPR} AS first")
    ).frame
    matrix = graph.adjacency_matrix()
    forward, backward = run_concurrently(
        priorities.sparkSession,
        partial(
            _propagate_min_priority,
            priorities,
            matrix,
            graph.num_edges,
            graph.hot_sources,
            plans,
        ),
        partial(
            _propagate_min_priority,
            priorities,
            transpose(matrix),
            graph.num_edges,
            graph.hot_targets,
            plans,
        ),
    )
    converged_cols = [
        name
        for name, result in (("above", forward), ("below", backward))
        if not result.metrics["changed"]
    ]
    propagated = priorities.join(
        forward.frame.selectExpr("asin", "first AS above"), "asin"
    )
    propagated = propagated.join(
        backward.frame.selectExpr("asin", "first AS below"), "asin"
    )
    subgraph_key = struct(lit(0), *converged_cols).alias("side")
    merge_map = materialize(
        propagated.select(
            "asin", expr("if(above = below, above, first) AS merged"), subgraph_key
        )
    ).frame
    retained_edges = graph.with_ends(merge_map).where(
        "src_side = dst_side AND src_merged != dst_merged"
    )
    edges = materialize(
        retained_edges.selectExpr("src_merged AS src", "dst_merged AS dst").distinct()
    ).frame
    return merge_map.drop("side"), Graph.of(edges)


def _propagate_min_priority(
    known: DataFrame, matrix: DataFrame, cells: int, hot: HotKeys, plans: int
) -> StoredTable:
    """Propagate the minimum ``first`` along the edges until convergence, for at most ``plans`` batches of steps.

    A vertex sends its value only in the step after it decreased, since its targets already have any older value.
    """
    aggregations = F.min("first").alias("first"), expr(
        "min(if(weight IS NULL, first, NULL)) AS old"
    )
    known = known.withColumn("old", col("first") + 1)
    with CachedMatrix(matrix, cells, hot, known) as adjacency:
        for _ in range(plans):
            for _ in range(STEPS_PER_PLAN):
                known = (
                    adjacency.carry(known)
                    .where("weight IS NULL OR first < old")
                    .groupBy("asin")
                    .agg(*aggregations)
                )
            state = checkpoint(known, changed=expr("count_if(first < old)"))
            if not state.metrics["changed"]:
                break
            known = state.frame
    return state


def _label_contracted_vertices(
    removed_edges: DataFrame, labels: DataFrame, pass_number: int
) -> DataFrame:
    """Assign each contracted vertex to the component in which it has both a predecessor and a successor, if any."""
    neighbours = removed_edges.selectExpr(
        "*", "if(src_bypassed, src, dst) AS asin", "if(src_bypassed, dst, src) AS other"
    )
    neighbour_labels = lookup_join(
        neighbours, labels.toDF("other", "label"), "other", "left"
    )
    by_label = neighbour_labels.groupBy(
        "asin",
        coalesce("label", _make_component_label(pass_number, "other")).alias("label"),
    )
    has_both_directions = expr(
        "any(src_bypassed) AND NOT every(src_bypassed) AS both_ways"
    )
    return by_label.agg(has_both_directions).where("both_ways").drop("both_ways")

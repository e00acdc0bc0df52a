"""Graph contraction that reduces depth while preserving reachability and distances between the remaining vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from linkloom.operators.graph import ENDPOINT_COLUMNS, Graph
from linkloom.operators.skew import fanout_join
from linkloom.sources.scratch import materialize


def contract_low_degree_vertices(
    graph: Graph, seed: int, protected: DataFrame | None = None
) -> tuple[Graph, DataFrame]:
    """Replace some low-degree vertices with shortcut edges; return the new graph and the removed edges.

    A vertex is a candidate if contracting it does not increase the edge count. No two adjacent
    vertices are contracted, nor any ``protected`` id, so a chain loses about a third of its length.
    In the removed edges, ``src_bypassed`` and ``dst_bypassed`` flag the contracted endpoint.
    """
    candidates = graph.vertices.where(
        "in_degree * double(out_degree) <= in_degree + out_degree"
    )
    candidates = (
        candidates
        if protected is None
        else candidates.join(protected, "asin", "left_anti")
    )
    # Break ties between adjacent candidates: the one with the higher hash is skipped this round.
    candidate_edges = graph.with_ends(
        candidates.select("asin", xxhash64(lit(seed), "asin").alias("lot"))
    )
    skipped = candidate_edges.selectExpr(
        "if(src_lot > dst_lot, src, dst) AS asin"
    ).distinct()
    contracted = materialize(
        candidates.join(skipped, "asin", "left_anti").selectExpr(
            "asin", "true AS bypassed"
        )
    ).frame
    edges = materialize(graph.with_ends(contracted, "left").fillna(False)).frame

    shortcuts = fanout_join(
        edges.where("dst_bypassed").selectExpr("src", "dst AS via", "weight AS before"),
        edges.where("src_bypassed").selectExpr("src AS via", "dst", "weight AS after"),
        "via",
    ).selectExpr(*ENDPOINT_COLUMNS, "before + after AS weight")
    is_removed = col("src_bypassed") | col("dst_bypassed")
    remaining = (
        edges.where(~is_removed)
        .select(*ENDPOINT_COLUMNS, "weight")
        .union(shortcuts)
        .where("src != dst")
    )
    min_weight_edges = remaining.groupBy(ENDPOINT_COLUMNS).agg(
        F.min("weight").alias("weight")
    )
    return Graph.of(materialize(min_weight_edges).frame), edges.where(is_removed)

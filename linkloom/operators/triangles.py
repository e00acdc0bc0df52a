"""Triangle counting on the link graph, an indicator of community structure for clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from linkloom.operators.graph import Graph, vertex_pairs
from linkloom.operators.skew import fanout_join, lookup_join
from linkloom.sources.scratch import materialize


def count_triangles(edges: DataFrame) -> DataFrame:
    """Count each vertex's ``neighbours`` and ``triangles``, with its local clustering coefficient as ``cohesion``.

    Direction, duplicate edges and self-loops are ignored. Each edge is oriented towards its
    higher-degree endpoint, so paths do not continue through a hub and its neighbours are never paired.
    """
    pairs = vertex_pairs(edges.where("src != dst")).selectExpr(
        "low AS src", "high AS dst"
    )
    graph = Graph.of(materialize(pairs).frame)
    degrees = graph.coded.vertices.selectExpr(
        "asin", "in_degree + out_degree AS neighbours"
    )
    with_degrees = lookup_join(
        graph.coded.edges,
        degrees.toDF("src", "src_degree"),
        "src",
        hot=graph.coded.hot_sources,
    )
    with_degrees = lookup_join(
        with_degrees,
        degrees.toDF("dst", "dst_degree"),
        "dst",
        hot=graph.coded.hot_targets,
    )
    # On a degree tie, the edge keeps its direction from the lower id to the higher.
    is_ascending = "src_degree <= dst_degree"
    oriented = materialize(
        with_degrees.selectExpr(
            f"if({is_ascending}, src, dst) AS src",
            f"if({is_ascending}, dst, src) AS dst",
        )
    ).frame

    paths = fanout_join(
        oriented.toDF("first", "second"), oriented.toDF("second", "third"), "second"
    )
    triangles = paths.join(
        oriented.toDF("first", "third"), ["first", "third"], "left_semi"
    )
    triangle_vertices = triangles.selectExpr(
        "explode(array(first, second, third)) AS asin"
    )
    counts = degrees.join(
        triangle_vertices.groupBy("asin").agg(count("*").alias("triangles")),
        "asin",
        "left",
    ).fillna(0)
    clustering_coefficient = expr(
        "try_divide(2 * triangles, neighbours * (neighbours - 1D))"
    )
    return graph.codes.decode(
        counts.withColumn("cohesion", clustering_coefficient), "asin"
    )

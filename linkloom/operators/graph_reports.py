"""Reports on the data quality and structure of a stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from linkloom.functions.numeric import round_significant
from linkloom.operators.graph import Graph, aggregate_edges_by_group, vertex_pairs
from linkloom.operators.matrix import CELL_KEY, sum_cells
from linkloom.operators.rows import top_n_per_group
from linkloom.operators.skew import lookup_join
from linkloom.sources.scratch import materialize

EDGE_CHECKS = {
    "edge_rows": "sum(edges)",
    "null_ends": "sum(edges) FILTER (WHERE low IS NULL)",
    "self_links": "sum(edges) FILTER (WHERE low = high)",
    "repeated_links": "sum(edges - directions) FILTER (WHERE low IS NOT NULL)",
    "one_way_links": "count_if(low < high AND directions = 1)",
}
VERTEX_CHECKS = {
    "no_in_links": "count_if(sent > 0 AND received = 0)",
    "no_out_links": "count_if(received > 0 AND sent = 0)",
    "node_rows": "sum(nodes)",
    "null_ids": "sum(nodes) FILTER (WHERE asin IS NULL)",
    "repeated_ids": "count_if(asin IS NOT NULL AND nodes > 1)",
    "vertices_without_node": "count_if(nodes = 0)",
    "nodes_without_link": "count_if(asin IS NOT NULL AND sent + received = 0)",
}


def integrity_report(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return a single row counting the data quality issues that distort ranking and clustering."""
    pair_counts = edges.groupBy(
        F.expr("CASE WHEN src <= dst THEN src WHEN dst < src THEN dst END AS low"),
        F.expr("CASE WHEN src <= dst THEN dst WHEN dst < src THEN src END AS high"),
    ).agg(
        F.count("*").alias("edges"),
        F.expr("max(int(src <= dst)) + max(int(src > dst)) AS directions"),
    )
    id_counts = (
        edges.dropna(subset=["src", "dst"])
        .selectExpr(
            "stack(2, src, 1, 0, 0, dst, 0, 1, 0) AS (asin, sent, received, nodes)"
        )
        .union(nodes.selectExpr("asin", "0", "0", "1"))
        .groupBy("asin")
        .agg(*(F.sum(name).alias(name) for name in ("sent", "received", "nodes")))
    )
    edge_metrics = pair_counts.selectExpr(
        *(f"{expr} AS {name}" for name, expr in EDGE_CHECKS.items())
    )
    vertex_metrics = id_counts.selectExpr(
        *(f"{expr} AS {name}" for name, expr in VERTEX_CHECKS.items())
    )
    metrics = edge_metrics.unionByName(vertex_metrics, allowMissingColumns=True)
    return metrics.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics.columns)
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Compute each vertex's degrees, mutual link count and column sum in the initial clustering matrix."""
    endpoints = vertex_pairs(edges).selectExpr(
        "stack(2, low, down, up, high, up, down) AS (asin, received, sent)",
        "up > 0 AND down > 0 AS mutual",
    )
    degrees = endpoints.groupBy("asin").agg(
        F.sum("received").alias("in_degree"),
        F.sum("sent").alias("out_degree"),
        count_if("mutual").alias("mutual"),
    )
    return degrees.selectExpr(
        "*",
        "if(in_degree > 0, (out_degree + 1) / (in_degree + 1), NULL) AS start_column_sum",
    )


def product_makers(nodes: DataFrame) -> DataFrame:
    """Return the minimum non-null ``maker`` per product, omitting products without one."""
    return (
        nodes.dropna(subset=["asin", "maker"])
        .groupBy("asin")
        .agg(F.min("maker").alias("maker"))
    )


def maker_flows(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition matrix between makers: ``src_maker``, ``dst_maker``, ``links``, ``share``."""
    groups = materialize(
        product_makers(nodes).withColumnRenamed("maker", "group")
    ).frame
    return aggregate_edges_by_group(edges, groups).toDF(
        "src_maker", "dst_maker", "links", "share"
    )


def top_ranked_per_maker(
    ranks: DataFrame, nodes: DataFrame, count: int = 5
) -> DataFrame:
    """Return each maker's top ``count`` products by PageRank, with the total rank of all its products."""
    ranked_products = materialize(ranks.join(product_makers(nodes), "asin")).frame
    top_products = top_n_per_group(
        ranked_products,
        ["maker"],
        [round_significant(col("pagerank")).desc(), "asin"],
        count,
    )
    totals = ranked_products.groupBy("maker").agg(F.sum("pagerank").alias("maker_rank"))
    return top_products.join(totals, "maker").select(
        "maker", "position", "asin", "pagerank", "maker_rank"
    )


def rank_contributors(graph: Graph, ranks: DataFrame, count: int = 3) -> DataFrame:
    """Return each product's top ``count`` rank contributors, with their ``share`` of its incoming rank."""
    cells = lookup_join(
        graph.transition_matrix(),
        ranks.toDF("col_id", "pagerank"),
        "col_id",
        hot=graph.hot_sources,
    )
    contributions = sum_cells(
        cells.selectExpr(*CELL_KEY, "val * pagerank AS val")
    ).toDF("asin", "linker", "passed")
    contributions = materialize(contributions).frame
    top_contributors = top_n_per_group(
        contributions,
        ["asin"],
        [round_significant(col("passed")).desc(), "linker"],
        count,
    )
    totals = contributions.groupBy("asin").agg(F.sum("passed").alias("total"))
    return top_contributors.join(totals, "asin").selectExpr(
        "asin", "position", "linker", "passed / total AS share"
    )

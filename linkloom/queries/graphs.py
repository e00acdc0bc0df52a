"""Queries that validate, update, analyze and profile the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import (
    components,
    cores,
    estimates,
    graph_reports,
    recommend,
    recrawl,
    strong_components,
    triangles,
)
from linkloom.operators.graph import Graph, distinct_links
from linkloom.plans import upkeep
from linkloom.sources.readers import load_table, table_path
from linkloom.sources.scratch import materialize, scratch_path


def graph_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row counting the data quality issues in the stored edges and nodes."""
    return graph_reports.integrity_report(
        _edges(spark, data_dir), _load_nodes(spark, data_dir)
    )


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's degrees and its column sum in the initial MCL matrix, which may deviate from 1."""
    return graph_reports.vertex_degrees(_edges(spark, data_dir))


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition probability of each edge from its source vertex."""
    return Graph.of(_edges(spark, data_dir)).transition_matrix()


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's triangle count and local clustering coefficient, which indicate cluster structure."""
    return triangles.count_triangles(_edges(spark, data_dir))


def maker_link_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the product graph into a maker-to-maker transition matrix."""
    return graph_reports.maker_flows(
        _edges(spark, data_dir), _load_nodes(spark, data_dir)
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each product with its weakly connected component."""
    return components.connected_components(
        _edges(spark, data_dir), _load_nodes(spark, data_dir)
    )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's k-core number, to identify the dense subgraph worth clustering."""
    return cores.core_numbers(_edges(spark, data_dir))


def rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and flag rank traps, which have no outgoing edges and accumulate PageRank."""
    return strong_components.find_rank_traps(_edges(spark, data_dir))


def two_step_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top ten two-hop candidates by path count, excluding those it links to directly."""
    return recommend.two_step_candidates(_edges(spark, data_dir))


def co_linked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten most similar products by Jaccard similarity of the pages linking to them."""
    return recommend.co_linked(_edges(spark, data_dir))


def symmetrize_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge in both directions, dropping self-loops and duplicates."""
    return upkeep.symmetrize(
        spark, table_path(data_dir, "graph_edges"), scratch_path(spark, "symmetric")
    )


def sample_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, uniform 10% sample of the edges, capped at 100,000 rows."""
    return upkeep.sample(
        spark, table_path(data_dir, "graph_edges"), scratch_path(spark, "sample")
    )


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate in-degree and out-degree quantiles for job sizing and hub detection."""
    return estimates.degree_quantiles(_edges(spark, data_dir))


def approx_three_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many products can reach each product within three hops."""
    return estimates.approx_ancestor_counts(
        Graph.of(materialize(distinct_links(_edges(spark, data_dir))).frame)
    )


def merge_crawl_into_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new crawl's products into the nodes table and return the result."""
    records_path = table_path(data_dir, "scraped_products")
    nodes_path = table_path(data_dir, "graph_nodes")
    return upkeep.merge_nodes(
        spark, records_path, scratch_path(spark, "nodes"), seed_path=nodes_path
    )


def merge_crawl_into_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the outgoing edges of recrawled products and return the updated edges table."""
    records_path = table_path(data_dir, "scraped_products")
    nodes_path = table_path(data_dir, "graph_nodes")
    edges_path = table_path(data_dir, "graph_edges")
    return upkeep.merge_edges(
        spark,
        records_path,
        nodes_path,
        scratch_path(spark, "edges"),
        seed_path=edges_path,
    )


def link_changes_between_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges added or removed for recrawled products, compared with the stored graph."""
    return recrawl.diff_links(
        _edges(spark, data_dir), load_table(spark, data_dir, "scraped_products")
    )


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "graph_edges")


def _load_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "graph_nodes")

"""Queries that replay a stored table through a streaming job and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources.readers import load_table
from linkloom.sources.writers import write_lines
from linkloom.streaming import links, products
from linkloom.streaming.runner import replay


def stream_clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the record stream, keeping the first priced record for each product."""
    output_dir = replay(
        load_table(spark, data_dir, "scraped_products"), products.track_clean_products
    )
    return products.clean_products_table(spark, output_dir).read()


def stream_pages_to_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest priced record for each product from the page stream."""
    output_dir = replay(
        load_table(spark, data_dir, "fetched_pages"), products.track_latest_products
    )
    return products.latest_products_table(spark, output_dir).read()


def stream_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, unpriced records, products and links per hour, including all late-arriving data."""
    output_dir = replay(
        load_table(spark, data_dir, "scraped_products"), products.track_progress
    )
    return products.progress_table(spark, output_dir).read()


def stream_feed_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct edges, each emitted once a feed line for its destination has arrived."""
    output_dir = replay(
        load_table(spark, data_dir, "crawl_feed"), links.track_graph, write=write_lines
    )
    return links.graph_tables(spark, output_dir).edges.read()


def stream_crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that are linked to but not yet scraped when the stream ends."""
    output_dir = replay(
        load_table(spark, data_dir, "scraped_products"), links.track_frontier
    )
    return links.frontier_table(spark, output_dir).read()


def stream_inlink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's in-degree after applying all link inserts and deletes from recrawls."""
    output_dir = replay(
        load_table(spark, data_dir, "scraped_products"), links.track_in_links
    )
    return links.in_links_table(spark, output_dir).read()

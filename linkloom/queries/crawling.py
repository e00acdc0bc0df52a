"""Queries on fetched pages, scraped records and crawl feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import crawl, estimates, feed, pages
from linkloom.plans import crawling
from linkloom.sources import schemas
from linkloom.sources.readers import (
    load_table,
    read_records,
    export_table_as_text,
    table_path,
)
from linkloom.sources.scratch import scratch_path
from linkloom.sources.writers import write_lines


def scrape_pages_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full scraping job, converting the shop's pages into a cleaned feed with one line per product."""
    return crawling.scrape(
        spark, table_path(data_dir, "fetched_pages"), scratch_path(spark, "scrape")
    )


def extract_product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ID, title, maker, price, rating and review count from each successfully fetched page."""
    return pages.extract_products(load_table(spark, data_dir, "fetched_pages")).drop(
        "fetched_at", "product_links"
    )


def extract_product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first 25 product links from each successfully fetched page as URLs to crawl."""
    return pages.extract_links(load_table(spark, data_dir, "fetched_pages"))


def filter_allowed_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter fetches to those whose host is the shop's domain or one of its subdomains."""
    return pages.filter_by_domain(load_table(spark, data_dir, "fetched_pages")).select(
        "fetch_id", "url", "host"
    )


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scraped records, keeping each product's first record with a non-null price."""
    return crawl.clean_products(load_table(spark, data_dir, "scraped_products"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history over the crawl, with a validity interval per price (SCD Type 2)."""
    return crawling.record_prices(
        spark, table_path(data_dir, "scraped_products"), scratch_path(spark, "prices")
    )


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linked products that have not been scraped yet, with their URLs for the next crawl."""
    return crawling.list_frontier(
        spark, table_path(data_dir, "scraped_products"), scratch_path(spark, "frontier")
    )


def crawl_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's crawl depth as the minimum number of hops from the start URLs."""
    return crawl.depths(
        load_table(spark, data_dir, "scraped_products"),
        load_table(spark, data_dir, "start_urls"),
    )


def approx_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative number of scraped and discovered products by day."""
    return estimates.crawl_coverage(load_table(spark, data_dir, "scraped_products"))


def export_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each scraped record as a tab-separated line with a nested list of links."""
    return crawling.export_records(
        spark, table_path(data_dir, "scraped_products"), scratch_path(spark, "export")
    )


def export_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each scraped record as a line containing its ID, a struct, an array of numbered links and a map."""
    nested_records = load_table(spark, data_dir, "scraped_products").selectExpr(
        "item_seq",
        "asin",
        "struct(title, maker) AS names",
        "transform(product_links, (link, index) -> struct(index + 1 AS position, link)) AS links",
        "map('raters', bigint(raters), 'seq', item_seq) AS counters",
    )
    lines = feed.format_feed_lines(
        nested_records, "item_seq", ["asin", "names", "links", "counters"]
    )
    write_lines(lines, scratch_path(spark, "export"))
    return lines


def load_crawl_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed line into a typed record, setting unparseable fields to null."""
    return feed.parse_feed(load_table(spark, data_dir, "crawl_feed"))


def validate_crawl_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected feed lines, each with the first validation rule it fails."""
    return crawling.validate_feed(
        spark, table_path(data_dir, "crawl_feed"), scratch_path(spark, "validation")
    )


def crawl_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's nodes, edges and vertex count, and return the edges between crawled products."""
    _, edges = crawling.build_graph(
        spark,
        export_table_as_text(spark, data_dir, "crawl_feed"),
        scratch_path(spark, "graph"),
    )
    return edges


def crawl_to_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed's graph, then read back its nodes and vertex count as a downstream job would."""
    output_path = scratch_path(spark, "graph")
    crawling.build_graph(spark, table_path(data_dir, "crawl_feed"), output_path)
    num_vertices = read_records(
        spark, f"{output_path}/num_vertices", schemas.VERTEX_COUNT
    ).scalar()
    return read_records(spark, f"{output_path}/nodes", schemas.NODES).withColumn(
        "num_vertices", num_vertices
    )

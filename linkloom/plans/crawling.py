"""Crawl processing jobs: convert pages to a feed, and a feed to a stored graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from linkloom.functions.urls import PRODUCT_BASE_URL, SHOP_DOMAIN
from linkloom.operators import crawl, feed, pages, prices
from linkloom.session import run_concurrently
from linkloom.sources import schemas
from linkloom.sources.readers import read_lines, read_records
from linkloom.sources.scratch import materialize, store
from linkloom.sources.writers import (
    write_delimited,
    write_lines,
    write_parquet,
    write_value,
)


def scrape(
    spark: SparkSession,
    pages_path: str,
    output_path: str,
    domain: str = SHOP_DOMAIN,
    link_limit: int = pages.LINK_LIMIT,
) -> DataFrame:
    """Parse fetched pages into ``feed``, with one line per product from its first page that has a price."""
    domain_pages = pages.filter_by_domain(
        read_records(spark, pages_path, schemas.PAGES), domain
    )
    records = pages.extract_products(domain_pages, link_limit)
    products = materialize(crawl.clean_products(records, arrival="fetch_id")).frame
    write_lines(feed.format_feed_lines(products, "fetch_id"), f"{output_path}/feed")
    return products


def export_records(
    spark: SparkSession,
    records_path: str,
    output_path: str,
    fields: Sequence[str] = schemas.PRODUCT_FIELDS,
    delimiter: str = "\t",
) -> DataFrame:
    """Write every raw scraped record as a line of ``feed``."""
    lines = feed.format_feed_lines(
        read_records(spark, records_path, schemas.RECORDS),
        "item_seq",
        fields,
        delimiter,
    )
    write_lines(lines, f"{output_path}/feed")
    return lines


def list_frontier(
    spark: SparkSession,
    records_path: str,
    output_path: str,
    base_url: str = PRODUCT_BASE_URL,
    by_rank: bool = False,
) -> DataFrame:
    """Write the ``urls`` of linked but unscraped products, in discovery order.

    With ``by_rank``, sort by descending PageRank first, for crawls that cannot fetch every URL.
    """
    find_frontier, priority = (
        (crawl.ranked_frontier, [desc("pagerank")]) if by_rank else (crawl.frontier, [])
    )
    frontier = materialize(
        find_frontier(read_records(spark, records_path, schemas.RECORDS), base_url)
    ).frame
    write_delimited(
        frontier.orderBy(*priority, "first_seq", "asin"), f"{output_path}/urls", ["url"]
    )
    return frontier


def record_prices(
    spark: SparkSession, records_path: str, output_path: str
) -> DataFrame:
    """Write each product's prices and their validity periods to ``price_history``."""
    periods = prices.compute_price_periods(
        read_records(spark, records_path, schemas.RECORDS)
    )
    return store(periods, f"{output_path}/price_history").frame


def validate_feed(spark: SparkSession, feed_path: str, output_path: str) -> DataFrame:
    """Write valid feed lines as typed ``records``, and invalid lines to ``quarantine`` with a rejection reason."""
    validated_df = feed.validate_feed_lines(read_lines(spark, feed_path))
    valid_df = validated_df.where("reason IS NULL").drop("reason", "line_text")
    invalid_df = validated_df.where("reason IS NOT NULL").select(
        "line_no", "reason", "line_text"
    )
    quarantine, _ = run_concurrently(
        spark,
        lambda: store(invalid_df, f"{output_path}/quarantine"),
        lambda: write_parquet(valid_df, f"{output_path}/records"),
    )
    return quarantine.frame


def build_graph(
    spark: SparkSession, feed_path: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Parse a feed and write its ``nodes``, the ``edges`` between crawled products, and ``num_vertices``.

    Returns the feed's typed records and the edges.
    """
    records = materialize(
        feed.parse_feed(read_lines(spark, feed_path)), num_vertices=count("asin")
    )
    edges = materialize(feed.crawled_edges(records.frame)).frame
    run_concurrently(
        spark,
        lambda: write_delimited(
            records.frame, f"{output_path}/nodes", schemas.NODE_FIELDS
        ),
        lambda: write_delimited(edges, f"{output_path}/edges"),
        lambda: write_value(
            spark, records.metrics["num_vertices"], f"{output_path}/num_vertices"
        ),
    )
    return records.frame, edges

"""Streaming jobs that maintain product tables and crawl statistics.

These jobs accept arbitrarily late data, so they use no watermark. Each is an order-independent
aggregation, so its result does not depend on batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.urls import SHOP_DOMAIN
from linkloom.operators import crawl, pages
from linkloom.operators.rows import last_per_key
from linkloom.sources import schemas
from linkloom.sources.scratch import discard, materialize
from linkloom.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    read_stream,
    start,
)
from linkloom.streaming.sink import UpsertTable

PRODUCT = f"{schemas.NODES}, product_links array<string>"
PROGRESS = "hour_start timestamp, records bigint, unpriced bigint, products bigint, links bigint"


def clean_products_table(spark: SparkSession, output_path: str) -> UpsertTable:
    """Return the table maintained by ``track_clean_products``."""
    return UpsertTable(
        spark, f"{output_path}/clean_products", f"item_seq bigint, {PRODUCT}", ["asin"]
    )


def latest_products_table(spark: SparkSession, output_path: str) -> UpsertTable:
    """Return the table maintained by ``track_latest_products``."""
    return UpsertTable(
        spark, f"{output_path}/latest_products", f"fetch_id bigint, {PRODUCT}", ["asin"]
    )


def progress_table(spark: SparkSession, output_path: str) -> UpsertTable:
    """Return the table maintained by ``track_progress``."""
    return UpsertTable(spark, f"{output_path}/progress", PROGRESS, ["hour_start"])


def track_clean_products(
    spark: SparkSession,
    records_path: str,
    output_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each product's first priced record from a stream of scraped records."""
    records = read_stream(spark, records_path, schemas.RECORDS, files_per_batch)
    table = clean_products_table(spark, output_path)
    return start(crawl.clean_products(records), table.upsert, output_path, interval)


def track_latest_products(
    spark: SparkSession,
    pages_path: str,
    output_path: str,
    domain: str = SHOP_DOMAIN,
    link_limit: int = pages.LINK_LIMIT,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each product's latest priced record, by fetch time, from a stream of pages."""
    domain_pages = pages.filter_by_domain(
        read_stream(spark, pages_path, schemas.PAGES, files_per_batch), domain
    )
    priced_products = pages.extract_products(domain_pages, link_limit).where(
        "price IS NOT NULL"
    )
    latest_products = last_per_key(
        priced_products, ["asin"], ["fetched_at", "fetch_id"]
    )
    return start(
        latest_products,
        latest_products_table(spark, output_path).upsert,
        output_path,
        interval,
    )


def track_progress(
    spark: SparkSession,
    records_path: str,
    output_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of records, unpriced records, distinct products and links per UTC hour."""
    records = read_stream(spark, records_path, schemas.RECORDS, files_per_batch)
    # Split each row into a record event and a product event, so each is deduplicated and counted separately.
    events = records.selectExpr(
        "timestamp_seconds(floor(unix_seconds(scraped_at) / 3600) * 3600) AS hour_start",
        """stack(2, item_seq, price IS NULL, array_size(filter(product_links, link -> link != '')), NULL,
                    NULL, NULL, NULL, asin) AS (item_seq, unpriced, links, asin)""",
    )
    table = progress_table(spark, output_path)

    def process_batch(new_events: DataFrame, batch_id: int) -> None:
        deltas = materialize(
            new_events.groupBy("hour_start").agg(
                count("item_seq").alias("records"),
                count_if("unpriced").alias("unpriced"),
                count("asin").alias("products"),
                expr("coalesce(sum(links), 0) AS links"),
            )
        )
        table.add(deltas.frame, batch_id)
        discard(deltas)

    return start(deduplicate_stream(events), process_batch, output_path, interval)

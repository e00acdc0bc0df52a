"""DuckDB SQL for the expected contents of the streaming output tables after the final micro-batch."""

from linkloom.queries.crawling_sql import (
    CLEAN_PRODUCTS,
    CRAWL_FRONTIER,
    FEED_EDGES_CTES,
)

STREAM_CLEAN_PRODUCTS = CLEAN_PRODUCTS
STREAM_CRAWL_FRONTIER = f"SELECT asin, url, first_seq FROM ({CRAWL_FRONTIER})"
STREAM_FEED_TO_GRAPH = f"WITH {FEED_EDGES_CTES} SELECT DISTINCT src, dst FROM feed_edges WHERE src IS NOT NULL"

STREAM_CRAWL_PROGRESS = """
SELECT make_timestamp(epoch_us(scraped_at) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS records, count(*) FILTER (price IS NULL) AS unpriced, count(DISTINCT asin) AS products,
       coalesce(sum(len([link FOR link IN product_links IF link <> ''])), 0)::BIGINT AS links
FROM (SELECT DISTINCT ON (item_seq) * FROM scraped_products) GROUP BY hour_start
"""

STREAM_INLINK_COUNTS = """
WITH latest AS (
    SELECT * FROM scraped_products WHERE price IS NOT NULL AND asin <> ''
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY scraped_at DESC, item_seq DESC) = 1)
SELECT link AS asin, count(DISTINCT linker) AS in_links
FROM (SELECT asin AS linker, unnest(product_links) AS link FROM latest) WHERE link <> '' GROUP BY link
"""

"""Extract product records and links from fetched pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    lit,
    posexplode,
    regexp_extract,
    replace,
    split,
)

from linkloom.functions.markup import extract_page_blocks
from linkloom.functions.urls import (
    PRODUCT_BASE_URL,
    SHOP_DOMAIN,
    in_domain,
    product_id,
    product_url,
    url_host,
)
from linkloom.session import repartition_for_parallelism

LINK_LIMIT = 25
TASK_BYTES = 300_000

# The shop's text formats for prices, ratings, review counts and the maker's byline.
PRICE_PATTERN = r"\$([0-9.]*)"
RATING_PATTERN = r"([0-9]+(?:\.[0-9]*)?) out of [0-9]+(?:\.[0-9]*)? stars"
RATERS_PATTERN = r"([0-9][0-9,]*) customer reviews"
BYLINE_PREFIX = "by\N{NO-BREAK SPACE}"

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def filter_by_domain(pages: DataFrame, domain: str = SHOP_DOMAIN) -> DataFrame:
    """Keep pages fetched from ``domain`` or its subdomains, and add a ``host`` column."""
    return pages.withColumn("host", url_host("url")).where(
        in_domain(col("host"), domain)
    )


def extract_products(pages: DataFrame, link_limit: int = LINK_LIMIT) -> DataFrame:
    """Extract one product record per successful fetch. Missing or unparseable fields become null."""
    return _with_html_blocks(pages).select(
        "fetch_id",
        "fetched_at",
        "asin",
        btrim("blocks.title", lit(WHITESPACE)).alias("title"),
        replace(btrim("blocks.maker", lit(WHITESPACE)), lit(BYLINE_PREFIX)).alias(
            "maker"
        ),
        coalesce(
            _parse_price("blocks.list_price"), _parse_price("blocks.actual_price")
        ).alias("price"),
        regexp_extract("blocks.stars", RATING_PATTERN, 1)
        .try_cast("double")
        .alias("rating"),
        replace(regexp_extract("blocks.reviews", RATERS_PATTERN, 1), lit(","))
        .try_cast("int")
        .alias("raters"),
        coalesce(array_remove(_split_links(link_limit), ""), array()).alias(
            "product_links"
        ),
    )


def extract_links(
    pages: DataFrame, link_limit: int = LINK_LIMIT, base_url: str = PRODUCT_BASE_URL
) -> DataFrame:
    """Return one row per link to crawl. Empty entries are dropped but still count toward ``position``."""
    exploded_links = posexplode(_split_links(link_limit)).alias("index", "link")
    links = (
        _with_html_blocks(pages)
        .select("fetch_id", "asin", exploded_links)
        .where("link != ''")
    )
    position = (col("index") + 1).alias("position")
    return links.select(
        "fetch_id",
        position,
        "asin",
        "link",
        product_url("link", base_url).alias("link_url"),
    )


def _with_html_blocks(pages: DataFrame) -> DataFrame:
    successful_fetches = pages.where(col("http_status").between(200, 299))
    product_pages = successful_fetches.select(
        "fetch_id", "fetched_at", "html", product_id("url").alias("asin")
    )
    return repartition_for_parallelism(product_pages, TASK_BYTES, pages).withColumn(
        "blocks", extract_page_blocks(col("html"), col("asin"))
    )


def _parse_price(column: str) -> Column:
    return regexp_extract(column, PRICE_PATTERN, 1).try_cast("double")


def _split_links(link_limit: int) -> Column:
    if link_limit < 0:
        raise ValueError("link_limit must not be negative")
    return F.slice(split("blocks.links", ","), 1, link_limit)

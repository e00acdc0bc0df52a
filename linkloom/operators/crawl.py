"""Clean scraped product records and report crawl progress."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from linkloom.functions.urls import PRODUCT_BASE_URL, product_id, product_url
from linkloom.operators.distances import link_distances
from linkloom.operators.graph import Graph
from linkloom.operators.pagerank import run_pagerank
from linkloom.operators.rows import first_per_key
from linkloom.sources.schemas import PRODUCT_FIELDS
from linkloom.sources.scratch import materialize


def clean_products(
    records: DataFrame,
    arrival: str = "item_seq",
    fields: Sequence[str] = PRODUCT_FIELDS,
) -> DataFrame:
    """Drop records with a null price, then deduplicate by product, keeping the earliest remaining record."""
    priced_records = records.where(col("price").isNotNull()).select(arrival, *fields)
    return first_per_key(priced_records, ["asin"], [arrival])


def start_ids(start_urls: DataFrame) -> DataFrame:
    """Extract the distinct product ids from the start URLs."""
    return start_urls.select(product_id("url").alias("asin")).distinct()


def extract_id_mentions(records: DataFrame) -> DataFrame:
    """Explode each record into one row per non-empty id: its own, flagged as ``scraped``, and each linked id."""
    ids = expr(
        "posexplode(concat(array(asin), coalesce(product_links, array())))"
    ).alias("place", "id")
    mentions = records.select("item_seq", "asin", ids).where("id != ''")
    return mentions.selectExpr(
        "id AS asin", "place = 0 AS scraped", "asin AS linker", "item_seq"
    )


def frontier(records: DataFrame, base_url: str = PRODUCT_BASE_URL) -> DataFrame:
    """Return linked but unscraped products with their referrer count and first-seen sequence number."""
    scraped = F.max("scraped").alias("scraped")
    first_seq = F.min("item_seq").alias("item_seq")
    by_referrer = (
        extract_id_mentions(records).groupBy("asin", "linker").agg(scraped, first_seq)
    )
    by_product = by_referrer.groupBy("asin").agg(
        scraped, first_seq, count("linker").alias("linkers")
    )
    return by_product.where("NOT scraped").select(
        "asin",
        product_url("asin", base_url).alias("url"),
        "linkers",
        col("item_seq").alias("first_seq"),
    )


def ranked_frontier(records: DataFrame, base_url: str = PRODUCT_BASE_URL) -> DataFrame:
    """Return the ``frontier`` with each product's ``pagerank`` over the distinct links seen so far, or 0 if none."""
    links = (
        extract_id_mentions(records)
        .where("linker != '' AND NOT scraped")
        .selectExpr("linker AS src", "asin AS dst")
    )
    ranks = run_pagerank(Graph.of(materialize(links.distinct()).frame)).ranks
    return (
        frontier(records, base_url).join(ranks, "asin", "left").fillna(0.0, "pagerank")
    )


def depths(records: DataFrame, start_urls: DataFrame) -> DataFrame:
    """Return each known id's distance from the start URLs (null if unreachable) and whether it was scraped."""
    seed_ids = start_ids(start_urls).where("asin != ''")
    mentions = (
        extract_id_mentions(records)
        .where("linker != ''")
        .select("asin", "scraped", "linker")
    )
    mentions = materialize(mentions.distinct()).frame
    links = mentions.where("NOT scraped").selectExpr("linker AS src", "asin AS dst")
    combined = link_distances(links, seed_ids).unionByName(
        mentions.drop("linker"), allowMissingColumns=True
    )
    return combined.groupBy("asin").agg(
        F.min("depth").alias("depth"), expr("count_if(scraped) > 0 AS scraped")
    )

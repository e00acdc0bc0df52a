"""Incremental updates to a stored graph from a new crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from linkloom.operators.crawl import clean_products
from linkloom.operators.graph import ENDPOINT_COLUMNS
from linkloom.operators.skew import lookup_join
from linkloom.sources.schemas import NODE_FIELDS
from linkloom.sources.scratch import materialize


def merge_nodes(nodes: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert new records into ``nodes`` by product id and tag each row with its ``origin``."""
    new_records = _clean_new_records(records, *NODE_FIELDS)
    existing_ids = nodes.select("asin").distinct().withColumn("origin", lit("replaced"))
    upserted = new_records.join(existing_ids, "asin", "left").fillna(
        "inserted", "origin"
    )
    unchanged = lookup_join(
        nodes.select(*NODE_FIELDS), new_records.select("asin"), "asin", "left_anti"
    )
    return upserted.unionByName(unchanged.withColumn("origin", lit("kept")))


def merge_edges(
    edges: DataFrame, records: DataFrame, nodes: DataFrame | None = None
) -> DataFrame:
    """Replace the outgoing edges of each product in ``records`` and tag each edge with its ``origin``.

    If ``nodes`` is given, new edges are kept only if they point to an existing node or a new record.
    """
    new_records = _clean_new_records(records, "asin", "product_links")
    new_edges = _explode_links(new_records)
    if nodes is not None:
        valid_targets = (
            nodes.select("asin")
            .union(new_records.select("asin"))
            .distinct()
            .toDF("dst")
        )
        new_edges = lookup_join(new_edges, valid_targets, "dst", "left_semi")
    unchanged = lookup_join(
        edges, new_records.selectExpr("asin AS src"), "src", "left_anti"
    )
    return unchanged.selectExpr(*ENDPOINT_COLUMNS, "'kept' AS origin").union(
        new_edges.selectExpr(*ENDPOINT_COLUMNS, "'new'")
    )


def diff_links(edges: DataFrame, records: DataFrame) -> DataFrame:
    """Return the distinct links ``added`` or ``removed`` for products with both stored edges and a new record."""
    new_records = _clean_new_records(records, "asin", "product_links")
    old_edges = lookup_join(
        edges, new_records.selectExpr("asin AS src"), "src", "left_semi"
    )
    recrawled = new_records.join(
        edges.selectExpr("src AS asin").distinct(), "asin", "left_semi"
    )
    tagged_edges = old_edges.selectExpr(*ENDPOINT_COLUMNS, "false AS is_new").union(
        _explode_links(recrawled).selectExpr(*ENDPOINT_COLUMNS, "true")
    )
    links = (
        tagged_edges.where("dst != ''")
        .groupBy(ENDPOINT_COLUMNS)
        .agg(F.min("is_new").alias("added"), F.max("is_new").alias("present"))
    )
    return links.where("added OR NOT present").selectExpr(
        *ENDPOINT_COLUMNS, "if(added, 'added', 'removed') AS change"
    )


def _clean_new_records(records: DataFrame, *columns: str) -> DataFrame:
    return materialize(
        clean_products(records.where("asin != ''"), fields=columns).select(*columns)
    ).frame


def _explode_links(records: DataFrame) -> DataFrame:
    return records.selectExpr("asin AS src", "explode(product_links) AS dst").where(
        "dst IS NOT NULL"
    )

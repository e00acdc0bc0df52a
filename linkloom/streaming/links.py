"""Streaming jobs that maintain the link graph, the crawl frontier and in-link counts."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.parsing import parse_fields, split_fields
from linkloom.functions.urls import PRODUCT_BASE_URL, product_url
from linkloom.operators.crawl import extract_id_mentions
from linkloom.operators.feed import feed_links
from linkloom.operators.graph import ENDPOINT_COLUMNS
from linkloom.operators.rows import last_per_key
from linkloom.operators.skew import lookup_join
from linkloom.session import run_concurrently
from linkloom.sources import schemas
from linkloom.sources.scratch import discard, materialize
from linkloom.streaming.runner import FILES_PER_BATCH, read_stream, start
from linkloom.streaming.sink import UpsertTable


class GraphTables(NamedTuple):
    """The distinct node rows, the edges, and the pending links whose target has not been crawled yet."""

    nodes: UpsertTable
    edges: UpsertTable
    waiting: UpsertTable


def graph_tables(spark: SparkSession, output_path: str) -> GraphTables:
    """Return the tables maintained by ``track_graph``."""
    return GraphTables(
        UpsertTable(spark, f"{output_path}/nodes", schemas.NODES, schemas.NODE_FIELDS),
        UpsertTable(spark, f"{output_path}/edges", schemas.EDGES, ENDPOINT_COLUMNS),
        UpsertTable(spark, f"{output_path}/waiting", schemas.EDGES, ["dst", "src"]),
    )


def frontier_table(spark: SparkSession, output_path: str) -> UpsertTable:
    """Return the table maintained by ``track_frontier``."""
    return UpsertTable(
        spark,
        f"{output_path}/frontier",
        "asin string, url string, first_seq bigint",
        ["asin"],
    )


def in_links_table(spark: SparkSession, output_path: str) -> UpsertTable:
    """Return the table maintained by ``track_in_links``."""
    return UpsertTable(
        spark, f"{output_path}/in_links", "asin string, in_links bigint", ["asin"]
    )


def track_graph(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Build the graph incrementally from feed files; a link stays pending until its target is crawled."""
    lines = read_stream(spark, feed_path, "line_text string", files_per_batch, "text")
    fields = lines.select(split_fields("line_text").alias("fields"))
    records = fields.select(parse_fields("fields", schemas.FEED)).where(
        "asin IS NOT NULL"
    )
    tables = graph_tables(spark, output_path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_nodes, links = run_concurrently(
            spark,
            lambda: tables.nodes.upsert(batch.drop("links").distinct(), batch_id),
            lambda: materialize(feed_links(batch).distinct()),
        )
        crawled_ids = tables.nodes.ever_stored(
            links.frame.selectExpr("dst AS asin"), before=batch_id + 1
        )
        crawled_targets = crawled_ids.selectExpr("asin AS dst", "true AS ready")
        new_links = (
            lookup_join(links.frame, crawled_targets, "dst", "left")
            .fillna(False)
            .withColumn("waited", lit(False))
        )
        resolved_links = tables.waiting.lookup(
            batch_nodes.selectExpr("asin AS dst"), before=batch_id
        )
        changes = materialize(
            resolved_links.selectExpr(
                *ENDPOINT_COLUMNS, "true AS ready", "true AS waited"
            ).unionByName(new_links)
        )
        run_concurrently(
            spark,
            lambda: tables.edges.upsert(
                changes.frame.where("ready").select(ENDPOINT_COLUMNS).distinct(),
                batch_id,
            ),
            lambda: tables.waiting.upsert(
                changes.frame.where("waited OR NOT ready"), batch_id, col("ready")
            ),
        )
        discard(links, changes)

    return start(records, process_batch, output_path, interval)


def track_frontier(
    spark: SparkSession,
    records_path: str,
    output_path: str,
    base_url: str = PRODUCT_BASE_URL,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the frontier of linked but unscraped products; scraped products are removed permanently."""
    product_status = (
        extract_id_mentions(
            read_stream(spark, records_path, schemas.RECORDS, files_per_batch)
        )
        .groupBy("asin")
        .agg(F.max("scraped").alias("scraped"), F.min("item_seq").alias("first_seq"))
        .withColumn("url", product_url("asin", base_url))
    )
    process_batch = partial(
        frontier_table(spark, output_path).upsert, deleted=col("scraped")
    )
    return start(product_status, process_batch, output_path, interval)


def track_in_links(
    spark: SparkSession,
    records_path: str,
    output_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain in-link counts per product; a product's latest priced record replaces its previous out-links."""
    records = read_stream(spark, records_path, schemas.RECORDS, files_per_batch)
    valid_records = records.where("price IS NOT NULL AND asin != ''").selectExpr(
        "asin",
        "scraped_at",
        "item_seq",
        "array_distinct(filter(product_links, link -> link != '')) AS links",
    )
    out_links = UpsertTable(
        spark, f"{output_path}/out_links", "asin string, links array<string>", ["asin"]
    )
    in_links = in_links_table(spark, output_path)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        new_links = out_links.upsert(changes, batch_id)
        old_links = out_links.lookup(new_links.select("asin"), before=batch_id)
        signed_links = new_links.selectExpr("links", "1 AS sign").union(
            old_links.selectExpr("links", "-1")
        )
        by_target = signed_links.select(explode("links").alias("asin"), "sign").groupBy(
            "asin"
        )
        deltas = materialize(
            by_target.agg(F.sum("sign").alias("in_links")).where("in_links != 0")
        )
        in_links.add(deltas.frame, batch_id)
        discard(deltas)

    return start(
        last_per_key(valid_records, ["asin"], ["scraped_at", "item_seq"]),
        process_batch,
        output_path,
        interval,
    )

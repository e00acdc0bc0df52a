"""Format, parse and validate the crawl feed (one tab-separated line per product) and extract its edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, isnull, size, when

from linkloom.functions.formatting import format_line
from linkloom.functions.parsing import field, parse_fields, split_fields
from linkloom.operators.skew import fanout_join, lookup_join
from linkloom.sources import schemas
from linkloom.sources.scratch import materialize


def format_feed_lines(
    records: DataFrame,
    key: str,
    fields: Sequence[str] = schemas.PRODUCT_FIELDS,
    delimiter: str = "\t",
) -> DataFrame:
    """Return each record's ``key`` and its ``line_text``, formatted without scientific notation."""
    line = format_line(records.schema, fields, delimiter, exponents=False)
    return records.select(key, line.alias("line_text"))


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse every line into a typed record, even if malformed. Unparseable fields become null."""
    return _with_parsed_fields(lines).drop("line_text", "fields")


def validate_feed_lines(lines: DataFrame) -> DataFrame:
    """Return each line with its parsed fields and its first failed check as ``reason`` (null if valid)."""
    is_present = {
        name: field("fields", i).isNotNull()
        for i, name in enumerate(schemas.NODE_FIELDS)
    }
    invalid_price, invalid_rating, invalid_raters = (
        is_present[name] & isnull(name) for name in ("price", "rating", "raters")
    )
    reason = (
        when(size("fields") != len(schemas.PRODUCT_FIELDS), "field_count")
        .when(~is_present["asin"], "missing_asin")
        .when(~is_present["price"], "missing_price")
        .when(invalid_price | invalid_rating | invalid_raters, "bad_number")
        .when(isnull("links") | exists("links", isnull), "bad_links")
    )
    checked_lines = materialize(
        _with_parsed_fields(lines).withColumn("reason", reason).drop("fields")
    ).frame
    valid_lines = checked_lines.where("reason IS NULL")
    first_lines = valid_lines.groupBy("asin").agg(F.min("line_no").alias("first_line"))
    duplicate_reason = when(col("line_no") > col("first_line"), "repeated_asin")
    with_duplicate_flags = lookup_join(valid_lines, first_lines, "asin").withColumn(
        "reason", duplicate_reason
    )
    return checked_lines.where("reason IS NOT NULL").union(
        with_duplicate_flags.select(checked_lines.columns)
    )


def feed_links(records: DataFrame) -> DataFrame:
    """Explode each record's links into edges, whether or not the target was crawled."""
    return records.selectExpr("asin AS src", "explode(links) AS dst").where(
        "dst IS NOT NULL"
    )


def crawled_edges(records: DataFrame) -> DataFrame:
    """Return one edge per link and matching target record, dropping links to uncrawled products."""
    return fanout_join(
        feed_links(records), records.selectExpr("asin AS dst"), "dst"
    ).select("src", "dst")


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split_fields("line_text")).select(
        "*", *parse_fields("fields", schemas.FEED)
    )

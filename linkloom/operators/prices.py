"""Build each product's price history (SCD Type 2) from repeated crawl visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.rows import add_row_numbers
from linkloom.operators.skew import lookup_join
from linkloom.sources.scratch import materialize


def compute_price_periods(records: DataFrame) -> DataFrame:
    """Collapse each product's consecutive records with the same price into one row, ignoring null prices.

    Each product's records are deduplicated and ordered by ``(scraped_at, item_seq)``. A ``period``
    runs from ``valid_from`` to ``valid_to``, which is the start of the next period or null for the
    latest. Adjacent rows are compared with a self-join on row number instead of a window, so a
    single product can span many partitions.
    """
    priced_records = records.where("price IS NOT NULL AND asin != ''").select(
        "asin", "scraped_at", "item_seq", "price"
    )
    key_cols = ["asin", "scraped_at", "item_seq"]
    deduplicated = materialize(priced_records.dropDuplicates(key_cols))
    visits = add_row_numbers(deduplicated.frame, key_cols, "visit")
    previous_visits = visits.selectExpr("visit + 1 AS visit", "asin", "price")
    price_changes = materialize(
        visits.join(previous_visits, ["visit", "asin", "price"], "left_anti")
    ).frame
    periods = add_row_numbers(price_changes, ["visit"], "run")

    next_periods = periods.selectExpr(
        "run - 1 AS run", "struct(asin, scraped_at, visit) AS next"
    )
    first_periods = periods.groupBy("asin").agg(F.min("run").alias("first_run"))
    return (
        lookup_join(periods, first_periods, "asin")
        .join(next_periods, "run", "left")
        .selectExpr(
            "asin",
            "run - first_run + 1 AS period",
            "price",
            "scraped_at AS valid_from",
            "if(next.asin = asin, next.scraped_at, NULL) AS valid_to",
            f"coalesce(next.visit, {deduplicated.rows + 1}) - visit AS records",
        )
    )

"""Helpers for reading documents, materializing intermediate tables and joining decisions back to the input.

A document is identified by its ``doc_id`` and ``text``. Rows with the same id, including a null
id, are distinguished by their text, and rows that match on both are duplicates.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from linkloom.operators.skew import lookup_join
from linkloom.session import (
    LOOKUP_BYTES,
    partitions_for,
    get_setting,
    repartition_for_parallelism,
)
from linkloom.sources.scratch import StoredTable, materialize

DOCUMENT_KEY_FIELD = "document struct<doc_id:bigint,text_hash:bigint>"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
KEY_ROW_BYTES = 128
MIN_TASK_BYTES = 1_500_000


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (as valid UTF-8, with nulls replaced by empty strings) and ``extra_cols``.

    The corpus is repartitioned if it has too few files to use all cores. Also sets the session's
    Arrow batch byte limit if it is unset, since Spark's default is suited to narrow rows.
    """
    conf = docs.sparkSession.conf
    conf.set(ARROW_BATCH_BYTES_CONF, conf.get(ARROW_BATCH_BYTES_CONF, "2m"))
    return repartition_for_parallelism(
        docs.select(col("doc_id").cast("bigint"), text().alias("text"), *extra_cols),
        MIN_TASK_BYTES,
        docs,
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``document`` key and ``text`` for every row."""
    return select_texts(docs).select(_document_key(col("text")), "text")


def text() -> Column:
    return make_valid_utf8(coalesce("text", lit("")))


def join_decisions(docs: DataFrame, decisions: StoredTable, how: str) -> DataFrame:
    """Join ``decisions`` on ``document``, nesting the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(struct("*").alias("row"), _document_key(text())).join(
        with_join_hint(decisions), "document", how
    )


def keep(
    frame: DataFrame, input_rows: float | None = None, **metrics: Column
) -> StoredTable:
    """Materialize ``frame`` in the shared scratch directory.

    If given, ``input_rows`` is the number of narrow rows read by the final stage and determines its
    partition count. Tables with variable-length values report their bytes in the ``payload`` metric.
    """
    if input_rows is not None:
        frame = frame.coalesce(partitions_for(frame.sparkSession, input_rows))
    return materialize(frame, **metrics)


def rename_columns(table: StoredTable, *names: str) -> StoredTable:
    return replace(table, frame=table.frame.toDF(*names))


def is_broadcastable(table: StoredTable) -> bool:
    """Return whether the table is small enough to broadcast, based on its recorded metrics."""
    estimated_bytes = table.rows * KEY_ROW_BYTES + (table.metrics.get("payload") or 0)
    return estimated_bytes <= get_setting(table.frame.sparkSession, LOOKUP_BYTES)


def with_join_hint(table: StoredTable) -> DataFrame:
    """Return the table's DataFrame, with a broadcast hint if it is small enough to avoid a shuffle."""
    return broadcast(table.frame) if is_broadcastable(table) else table.frame


def skew_safe_join(
    rows: DataFrame, table: StoredTable, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``table``. Broadcast a small table; otherwise use a salted join."""
    return (
        rows.join(with_join_hint(table), on, how)
        if is_broadcastable(table)
        else lookup_join(rows, table.frame, on, how)
    )


def _document_key(valid_text: Column) -> Column:
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(valid_text).alias("text_hash")).alias("document")

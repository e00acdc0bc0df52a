"""Dense matrices: rows with explicit zeros, and positional dot products. Indexes are 1-based."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    size,
    sort_array,
    struct,
)

from linkloom.operators.graph import complete_edges
from linkloom.operators.rows import add_row_numbers, repeat_rows
from linkloom.operators.skew import find_hot_keys, lookup_join
from linkloom.session import LOOKUP_BYTES, get_setting
from linkloom.sources.scratch import materialize

DENSE_CELL_KEY = ["row_no", "col_no"]
COLUMN_OVERHEAD_BYTES = 64


def dense_adjacency_rows(
    edges: DataFrame, row_ids: DataFrame, self_links: bool = True
) -> DataFrame:
    """Return the full adjacency row, including zeros, for each distinct id in ``row_ids`` that is a vertex.

    Vertices are numbered in ascending order. Unlike in a transition matrix, the row is the source.
    """
    edges = complete_edges(edges).select("src", "dst")
    vertices = add_row_numbers(
        edges.selectExpr("explode(array(src, dst)) AS asin").distinct(),
        ["asin"],
        "number",
    )
    num_vertices = vertices.count()
    rows = materialize(
        vertices.join(row_ids, "asin", "left_semi").toDF("src", "row_no")
    )
    out_edges = lookup_join(edges, rows.frame, "src")
    nonzero_cells = lookup_join(
        out_edges,
        vertices.toDF("dst", "col_no"),
        "dst",
        hot=find_hot_keys(edges, "dst"),
    )
    nonzero_cells = nonzero_cells.select(DENSE_CELL_KEY)
    if self_links:
        nonzero_cells = nonzero_cells.union(rows.frame.select("row_no", "row_no"))
    grid = repeat_rows(
        rows.frame.select("row_no"),
        lit(num_vertices),
        "col_no",
        rows.rows * num_vertices,
    )
    return grid.join(
        nonzero_cells.distinct().withColumn("val", lit(1.0)), DENSE_CELL_KEY, "left"
    ).fillna(0.0, "val")


def dense_product(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Compute the dot product of each row ``(row_no, values)`` with each column ``(col_no, values)``.

    Elements are aligned by position, up to the length of the row. Null elements and missing column
    elements count as 0. The columns are split into blocks based on their measured size and broadcast,
    so the rows are scanned once per block and never shuffled.
    """
    stored = materialize(
        columns.select("col_no", "values"),
        size=F.sum(8 * size("values") + COLUMN_OVERHEAD_BYTES),
    )
    num_blocks = 1 + min(
        (stored.metrics["size"] or 0)
        // (get_setting(rows.sparkSession, LOOKUP_BYTES) + 1),
        stored.rows,
    )
    terms = "transform(values, (x, i) -> coalesce(double(x), 0D) * coalesce(get(column.values, i), 0D))"

    def multiply_block(index: int) -> DataFrame:
        block = stored.frame.where(
            pmod(F.hash("col_no"), lit(num_blocks)) == index
        ).agg(collect_list(struct("*")))
        pairs = rows.select(
            "row_no", "values", block.scalar().alias("block")
        ).withColumn("column", explode("block"))
        return pairs.selectExpr(
            "row_no",
            "column.col_no",
            f"aggregate({terms}, 0D, (sum, term) -> sum + term) AS val",
        )

    return reduce(DataFrame.union, map(multiply_block, range(num_blocks)))


def mean_vectors(vectors: DataFrame, column: str, group_col: str) -> DataFrame:
    """Average the non-null vectors per non-null ``group_col`` into ``values``. Null and missing elements count as 0."""
    # Prepend a 1 so that the sum at position 0 is the vector count.
    elements = expr(
        f"posexplode(array_prepend(cast({column} AS array<double>), 1D)) AS (position, val)"
    )
    by_position = (
        vectors.dropna(subset=[column, group_col])
        .select(group_col, elements)
        .groupBy(group_col, "position")
    )
    totals = by_position.agg(expr("coalesce(sum(val), 0D) AS total")).groupBy(group_col)
    sums = totals.agg(
        sort_array(collect_list(struct("position", "total")))["total"].alias("totals")
    )
    return sums.selectExpr(
        group_col,
        "transform(slice(totals, 2, size(totals)), total -> total / totals[0]) AS values",
    )


def gram_matrix(vectors: DataFrame, column: str, width: int | None = None) -> DataFrame:
    """Compute the Gram matrix ``X.T @ X``, where the rows of ``X`` are the vectors in ``column``.

    Null vectors are skipped, null elements count as 0 and short vectors are zero-padded. Each task
    multiplies its own rows, so only ``width²`` partial sums per task are shuffled.
    """
    non_null = vectors.where(col(column).isNotNull())
    if width is None:
        width = non_null.agg(F.max(size(column))).first()[0] or 0

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            arrays = batch.column(0)
            block = np.zeros((len(arrays), width))
            block[np.arange(width) < arrays.value_lengths().to_numpy()[:, None]] = (
                arrays.flatten().fill_null(0)
            )
            with np.errstate(all="ignore"):
                total += block.T @ block
        rows, cols = np.indices(total.shape, dtype=np.int32) + 1
        yield pa.record_batch(
            [rows.ravel(), cols.ravel(), total.ravel()], ["row_no", "col_no", "val"]
        )

    partials = non_null.select(column).mapInArrow(
        compute_partial_gram, "row_no int, col_no int, val double"
    )
    return partials.groupBy(DENSE_CELL_KEY).agg(F.sum("val").alias("val"))

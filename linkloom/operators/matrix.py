"""Linear algebra on sparse matrices ``(row_id, col_id, val)`` and sparse vectors ``(asin, val)``.

Missing cells are treated as 0. Duplicate cells are allowed: element-wise operators keep them as
separate rows, and products sum them.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    signum,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from linkloom.functions.numeric import is_finite
from linkloom.operators.rows import add_row_numbers
from linkloom.operators.skew import fanout_join, lookup_join, measure_fanout
from linkloom.session import LONG_COLUMN_CELLS, get_setting
from linkloom.sources.scratch import materialize

Axis = Literal["row", "col"]

CELL_KEY = ["row_id", "col_id"]
PAGE_SIZE = 100


def scale(matrix: DataFrame, factor: float | Column) -> DataFrame:
    """Multiply every value of a matrix or vector by ``factor``."""
    return matrix.withColumn("val", col("val") * factor)


def divide(matrix: DataFrame, divisor: float | Column | None) -> DataFrame:
    """Divide every value of a matrix or vector by ``divisor``; a zero or null divisor yields nulls."""
    return matrix.withColumn("val", try_divide("val", lit(divisor).cast("double")))


def power(matrix: DataFrame, exponent: float) -> DataFrame:
    """Raise every stored value to ``exponent``."""
    return matrix.withColumn("val", F.pow("val", lit(exponent)))


def largest_magnitude(matrix: DataFrame) -> Column:
    """Return the largest finite absolute value as a scalar subquery."""
    return matrix.where(is_finite(col("val"))).agg(F.max(F.abs("val"))).scalar()


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return matrix.select(
        col("col_id").alias("row_id"), col("row_id").alias("col_id"), "val"
    )


def add(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add element-wise, treating null and missing values as 0. Each duplicate cell is joined separately."""
    return _join_cells(left, right).select(
        *CELL_KEY, (col("left_val") + col("right_val")).alias("val")
    )


def subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Subtract element-wise, joining cells as in ``add``."""
    return _join_cells(left, right).select(
        *CELL_KEY, (col("left_val") - col("right_val")).alias("val")
    )


def product_terms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one unaggregated partial product ``(i, j)`` per pair of cells ``(i, k)`` and ``(k, j)``."""
    left_cells = left.dropna(subset=CELL_KEY).selectExpr(
        "row_id", "col_id AS via", "val AS left_val"
    )
    right_cells = right.dropna(subset=CELL_KEY).selectExpr(
        "row_id AS via", "col_id", "val AS right_val"
    )
    fanout = measure_fanout(left_cells, right_cells, "via")
    if fanout.widest > get_setting(left.sparkSession, LONG_COLUMN_CELLS):
        # A join key is skewed on both sides, possibly just from duplicates of a few cells, so pre-aggregate.
        pairs = fanout_join(
            _sum_duplicate_cells(left_cells, "left_val"),
            _sum_duplicate_cells(right_cells, "right_val"),
            "via",
        )
    else:
        pairs = fanout_join(left_cells, right_cells, "via", fanout)
    return pairs.selectExpr(*CELL_KEY, "left_val * right_val AS val")


def sum_cells(matrix: DataFrame) -> DataFrame:
    """Merge duplicate cells by summing their values."""
    return matrix.groupBy(CELL_KEY).agg(F.sum("val").alias("val"))


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two matrices, ignoring cells with a null index. The result is not pruned."""
    return sum_cells(product_terms(left, right))


def square(matrix: DataFrame) -> DataFrame:
    """Multiply a matrix by itself."""
    return multiply(matrix, matrix)


def multiply_vector(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply ``matrix`` by ``vector``, omitting rows with no matching vector entry."""
    entries = vector.selectExpr("asin AS col_id", "val AS entry")
    terms = lookup_join(matrix.dropna(subset=CELL_KEY), entries, "col_id")
    return terms.groupBy(col("row_id").alias("asin")).agg(
        expr("sum(val * entry) AS val")
    )


def normalize(matrix: DataFrame, axis: Axis) -> DataFrame:
    """Scale each row or column to sum to 1. A zero sum yields nulls; null ids form a single group."""
    return _divide_along_axis(matrix, axis, F.sum("val"))


def normalize_by_squares(
    matrix: DataFrame, axis: Axis, use_l2_norm: bool = False
) -> DataFrame:
    """Divide each row or column by its sum of squares, or by its L2 norm if ``use_l2_norm`` is set."""
    sum_of_squares = F.sum(col("val") * col("val"))
    return _divide_along_axis(
        matrix, axis, sqrt(sum_of_squares) if use_l2_norm else sum_of_squares
    )


def adjacency_lists(matrix: DataFrame, axis: Axis) -> DataFrame:
    """Collect each row or column into ``(id, cells)``, with cells sorted by their other index.

    Each list is a single array value. Use ``adjacency_pages`` if a list may be too large for that.
    """
    axis_col, other_col = _axis_columns(axis)
    return matrix.groupBy(col(axis_col).alias("id")).agg(
        _collect_sorted_cells(other_col)
    )


def adjacency_pages(
    matrix: DataFrame, axis: Axis, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the lists of ``adjacency_lists`` paginated as ``(id, page, cells)``, starting at page 1.

    No list is collected in chunks larger than one page.
    """
    axis_col, other_col = _axis_columns(axis)
    cells = add_row_numbers(matrix, [axis_col, other_col, "val"], "place").withColumn(
        "line", struct(axis_col)
    )
    offsets = cells.groupBy("line").agg(F.min("place").alias("start"))
    page = expr(f"(place - start) DIV {int(page_size)} + 1").alias("page")
    return (
        lookup_join(cells, offsets, "line")
        .groupBy(col(axis_col).alias("id"), page)
        .agg(_collect_sorted_cells(other_col))
    )


def _sum_duplicate_cells(cells: DataFrame, value_col: str) -> DataFrame:
    # Also group by sign, so an infinite factor still yields NaN wherever the unaggregated terms would.
    grouped = cells.groupBy(*cells.drop(value_col).columns, signum(value_col))
    return materialize(
        grouped.agg(F.sum(value_col).alias(value_col)).select(cells.columns)
    ).frame


def _collect_sorted_cells(other_col: str) -> Column:
    return sort_array(collect_list(struct(col(other_col).alias("other"), "val"))).alias(
        "cells"
    )


def _join_cells(left: DataFrame, right: DataFrame) -> DataFrame:
    pairs = lookup_join(
        left.selectExpr(*CELL_KEY, "val AS left_val"),
        right.selectExpr(*CELL_KEY, "val AS right_val"),
        CELL_KEY,
        "full",
    )
    return pairs.withColumns(
        {name: coalesce(name, lit(0.0)) for name in ("left_val", "right_val")}
    )


def _divide_along_axis(matrix: DataFrame, axis: Axis, divisor: Column) -> DataFrame:
    axis_col, _ = _axis_columns(axis)
    # Wrap the key in a struct for a null-safe join, so null ids also match their divisor.
    join_key = struct(axis_col).alias("line")
    divisors = (
        matrix.groupBy(axis_col)
        .agg(divisor.alias("divisor"))
        .select(join_key, "divisor")
    )
    cells = lookup_join(matrix.select("*", join_key), divisors, "line")
    return divide(cells, col("divisor")).select(matrix.columns)


def _axis_columns(axis: Axis) -> tuple[str, str]:
    if axis not in ("row", "col"):
        raise ValueError(f"axis must be 'row' or 'col', not {axis!r}")
    return ("row_id", "col_id") if axis == "row" else ("col_id", "row_id")

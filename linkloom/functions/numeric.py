"""Predicates and comparison helpers for double columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def is_positive_finite(value: Column) -> Column:
    """Check that ``value`` is positive and finite, and therefore a valid weight."""
    return (value > 0) & (value < math.inf)


def round_significant(value: Column, digits: int = 9) -> Column:
    """Round ``value`` to ``digits`` significant digits so floating-point summation order doesn't break ties."""
    return format_string(f"%.{digits - 1}e", value).try_cast("double")


def jaccard(intersection_size: str, left_size: str, right_size: str) -> Column:
    """Compute the Jaccard similarity of two sets from columns holding their sizes and intersection size."""
    return col(intersection_size) / (
        col(left_size) + col(right_size) - col(intersection_size)
    )

"""Salted joins for skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
it considers only the join's input size, not its output. This module therefore detects and salts
hot keys itself: the larger side of each is split into salt buckets, and the smaller side is
replicated to every bucket. Without hot keys these are plain joins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from linkloom.session import (
    HOT_KEY_ROWS,
    estimate_size_bytes,
    partitions_for,
    get_setting,
)
from linkloom.sources.scratch import materialize, create_literal_df

SALT_COLUMN = "_salt"
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 65_536
MIN_SALT_BUCKETS = 4
SAMPLE_ROWS_PER_HOT_KEY = 100
SMALL_ROW_BYTES = 32

Keys = str | Sequence[str]


@dataclass(frozen=True)
class HotKeys:
    """Up to ``MAX_HOT_KEYS`` hot keys, each with its salt bucket count and the join side to split."""

    table: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.table is not None

    def join_keys(self, on: Keys) -> list[str]:
        """Return the join keys, including the salt column if there are hot keys."""
        return [*_normalize_keys(on), SALT_COLUMN] if self else _normalize_keys(on)

    def salt_left(self, df: DataFrame, on: Keys) -> DataFrame:
        return self._salt(df, on, col("_cut_left")) if self else df

    def salt_right(self, df: DataFrame, on: Keys) -> DataFrame:
        return self._salt(df, on, ~col("_cut_left")) if self else df

    def split(self, df: DataFrame, on: Keys) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a hot key and all other rows."""
        if not self:
            return df.where(lit(False)), df
        return self._join(df, on, "left_semi"), self._join(df, on, "left_anti")

    def _join(self, df: DataFrame, on: Keys, how: str) -> DataFrame:
        conditions = [
            col(name).eqNullSafe(col(f"_key_{i}"))
            for i, name in enumerate(_normalize_keys(on))
        ]
        return df.join(broadcast(self.table), conditions, how)

    def _salt(self, df: DataFrame, on: Keys, is_split_side: Column) -> DataFrame:
        # The salt is deterministic, so a retried task assigns the same buckets regardless of row order.
        # Hashing the partition id spreads exact duplicates across buckets.
        bucket = pmod(F.hash(*df.columns, spark_partition_id()), col("_pieces"))
        salts = (
            when(is_split_side, array(bucket))
            .when(~is_split_side, sequence(lit(0), col("_pieces") - 1))
            .otherwise(array(lit(0)))
        )
        annotated = self._join(df, on, "left")
        return annotated.select(*df.columns, salts.alias(SALT_COLUMN)).withColumn(
            SALT_COLUMN, explode(SALT_COLUMN)
        )


NO_HOT_KEYS = HotKeys()


@dataclass(frozen=True)
class FanoutStats:
    """Size and skew statistics for a many-to-many join."""

    loads: DataFrame
    """Row counts per join key, as ``left_rows`` and ``right_rows``."""
    work: float
    """The total number of input and output rows."""
    widest: int
    """The maximum of ``min(left_rows, right_rows)`` over all keys."""
    hot: HotKeys


def hot_keys_from_counts(
    counts: DataFrame, on: Keys, count_col: str, max_count: int | None
) -> HotKeys:
    """Select hot keys from per-key row counts. Runs no Spark job if ``max_count`` is below the threshold."""
    return _select_hot_keys(counts, on, col(count_col), max_count)


def find_hot_keys(df: DataFrame, on: Keys) -> HotKeys:
    """Estimate the hot keys from a sample. The estimate affects only partition balance, never results."""
    threshold = get_setting(df.sparkSession, HOT_KEY_ROWS)
    if estimate_size_bytes(df) < threshold * SMALL_ROW_BYTES:
        return NO_HOT_KEYS
    fraction = min(1.0, SAMPLE_ROWS_PER_HOT_KEY / threshold)
    counts = (
        df.select(_normalize_keys(on))
        .sample(fraction, seed=0)
        .groupBy(_normalize_keys(on))
        .count()
    )
    return _select_hot_keys(counts, on, col("count") / fraction, math.inf)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "inner",
    hot: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with one or a few rows per key.

    The ``hot`` keys are estimated if not provided. Set ``tasks`` if the output is much larger
    than the input; this uses a shuffle hash join with ``lookup_df`` as the build side.
    """
    if how not in ("inner", "left", "left_semi", "left_anti", "full"):
        raise ValueError(f"Unsupported join type: {how}")
    hot = find_hot_keys(df, on) if hot is None else hot
    if hot and how == "full":
        unmatched = lookup_join(
            lookup_df, df.select(_normalize_keys(on)).distinct(), on, "left_anti"
        )
        return lookup_join(df, lookup_df, on, "left", hot).unionByName(
            unmatched, allowMissingColumns=True
        )
    df, lookup_df = _salt_join_sides(df, lookup_df, on, hot, tasks)
    return df.join(
        lookup_df.hint("shuffle_hash") if tasks else lookup_df, hot.join_keys(on), how
    ).drop(SALT_COLUMN)


def measure_fanout(left: DataFrame, right: DataFrame, on: str) -> FanoutStats:
    """Count a join's input and output rows per key without running the join."""
    tagged_keys = left.select(on, lit(True).alias("is_left")).union(
        right.select(on, lit(False))
    )
    rows_per_key = expr("double(left_rows) * right_rows + left_rows + right_rows")
    counts = materialize(
        tagged_keys.dropna()
        .groupBy(on)
        .agg(
            expr("count_if(is_left) AS left_rows"),
            expr("count_if(NOT is_left) AS right_rows"),
        ),
        work=F.sum(rows_per_key),
        heaviest=F.max(rows_per_key),
        widest=F.max(least("left_rows", "right_rows")),
    )
    hot = _select_hot_keys(
        counts.frame,
        on,
        rows_per_key,
        counts.metrics["heaviest"],
        expr("left_rows >= right_rows"),
    )
    return FanoutStats(
        counts.frame, counts.metrics["work"] or 0, counts.metrics["widest"] or 0, hot
    )


def fanout_join(
    left: DataFrame, right: DataFrame, on: str, stats: FanoutStats | None = None
) -> DataFrame:
    """Run a many-to-many inner join, sizing partitions by both input and output row counts."""
    stats = stats or measure_fanout(left, right, on)
    num_partitions = partitions_for(left.sparkSession, stats.work)
    left, right = _salt_join_sides(
        left.dropna(subset=on), right.dropna(subset=on), on, stats.hot, num_partitions
    )
    return left.join(right, stats.hot.join_keys(on)).drop(SALT_COLUMN)


def _salt_join_sides(
    left: DataFrame, right: DataFrame, on: Keys, hot: HotKeys, tasks: int | None
) -> list[DataFrame]:
    sides = [hot.salt_left(left, on), hot.salt_right(right, on)]
    return (
        [side.repartition(tasks, *hot.join_keys(on)) for side in sides]
        if tasks
        else sides
    )


def _select_hot_keys(
    counts: DataFrame,
    on: Keys,
    row_count: Column,
    max_count: float | None,
    split_left: Column | bool = True,
) -> HotKeys:
    spark = counts.sparkSession
    threshold = get_setting(spark, HOT_KEY_ROWS)
    if (max_count or 0) < threshold:
        return NO_HOT_KEYS
    num_buckets = least(
        ceil(row_count * MIN_SALT_BUCKETS / threshold), lit(MAX_SALT_BUCKETS)
    ).cast("int")
    keys = [col(name).alias(f"_key_{i}") for i, name in enumerate(_normalize_keys(on))]
    hot = counts.where(row_count >= threshold).select(
        *keys, num_buckets.alias("_pieces"), lit(split_left).alias("_cut_left")
    )
    top_keys = hot.orderBy(desc("_pieces")).limit(MAX_HOT_KEYS).collect()
    return HotKeys(create_literal_df(spark, top_keys, hot.schema) if top_keys else None)


def _normalize_keys(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)

"""Encode string ids as integers, which are much cheaper to hash, compare and shuffle.

A code is the id's hash, so edges can be encoded map-side, without a join. Among billions of ids
a few hashes do collide; a lookup table assigns each of those ids a unique negative code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from linkloom.operators.skew import NO_HOT_KEYS, HotKeys, lookup_join
from linkloom.session import CODE_BITS, get_setting
from linkloom.sources.scratch import StoredTable
from linkloom.sources.steps import StepStore, scratch_steps


@dataclass(frozen=True)
class IdEncoding:
    """A one-to-one mapping from distinct ``ids`` to integer codes."""

    ids: DataFrame
    clashes: StoredTable

    @classmethod
    def of(cls, ids: DataFrame, steps: StepStore = scratch_steps) -> IdEncoding:
        """Build an encoding for the ids in ``asin``, resolving hash collisions. The ids must be distinct."""
        ids, bits = ids.select("asin"), get_setting(ids.sparkSession, CODE_BITS)
        counts = ids.withColumn(
            "sharing",
            count("*").over(Window.partitionBy(_truncated_hash("asin", bits))),
        )
        collisions = counts.where("sharing > 1").select(
            "asin", (-1 - monotonically_increasing_id()).alias("code")
        )
        return cls(ids, steps("clashes", lambda: collisions, bits=lit(bits)))

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace ids with codes. The ``columns`` must contain only known ids."""
        for column in columns:
            code = _truncated_hash(column, self.clashes.metrics["bits"])
            if self.clashes.rows:
                joined = df.join(
                    self.clashes.frame.toDF(column, "_code"), column, "left"
                )
                df = joined.withColumn(column, coalesce("_code", code)).select(
                    df.columns
                )
            else:
                df = df.withColumn(column, code)
        return df

    def decode(
        self, df: DataFrame, column: str, hot_keys: HotKeys | None = NO_HOT_KEYS
    ) -> DataFrame:
        """Replace codes with ids. If ``column`` may be skewed, pass its ``hot_keys``, or None to detect them."""
        lookup = self.encode(
            self.ids.selectExpr(f"asin AS {column}", "asin AS _id"), column
        )
        return (
            lookup_join(df, lookup, column, hot=hot_keys)
            .withColumn(column, col("_id"))
            .select(df.columns)
        )


def _truncated_hash(column: str, bits: int) -> Column:
    return xxhash64(column).bitwiseAND(2**bits - 1)

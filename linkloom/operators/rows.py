"""Deduplicate, number and repeat rows without processing a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from linkloom.session import partitions_for
from linkloom.sources.scratch import materialize, create_literal_df

REPEAT_BLOCK_SIZE = 10_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key. Uses an aggregation, so it supports streaming."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Uses an aggregation, so it supports streaming."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    Spark also applies the window group limit before the shuffle, which keeps large groups cheap.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= n)


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally; unlike a plain ``orderBy``, rows with the same sort key can span several partitions."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add global 1-based row numbers by indexing each range partition of ``order_by`` and adding an offset."""
    indexed = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_index": monotonically_increasing_id()}
        )
    ).frame
    partition_stats = (
        indexed.groupBy("_range").agg(F.min("_index"), count("*")).collect()
    )
    offsets, next_number = [], 1
    for partition_id, first_index, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_number - first_index))
        next_number += row_count
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_range int, _offset bigint"
    )
    with_offsets = indexed.join(broadcast(offsets_df), "_range")
    return with_offsets.select(
        *df.columns, (col("_index") + col("_offset")).alias(output_col)
    )


def repeat_rows(
    df: DataFrame, times: Column, index_col: str, estimated_rows: int
) -> DataFrame:
    """Repeat each row ``times`` times, numbering the copies from 1 in ``index_col``.

    Large repeat counts are split into blocks and repartitioned before they are exploded.
    ``estimated_rows`` is the approximate output size and determines the partition count.
    """
    single_block = df.where(times.between(1, REPEAT_BLOCK_SIZE)).withColumn(
        index_col, lit(1).cast("bigint")
    )
    block_starts = sequence(
        lit(1), greatest(times.cast("bigint"), lit(1)), lit(REPEAT_BLOCK_SIZE)
    )
    multi_block = df.where(times > REPEAT_BLOCK_SIZE).withColumn(
        index_col, explode(block_starts)
    )
    blocks = single_block.union(
        multi_block.repartition(
            partitions_for(df.sparkSession, estimated_rows), *multi_block.columns
        )
    )
    return blocks.withColumn(
        index_col,
        explode(
            sequence(index_col, least(col(index_col) + REPEAT_BLOCK_SIZE - 1, times))
        ),
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )

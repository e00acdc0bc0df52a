"""Block-partitioned graph matrix for repeated multiplication or high-dimensional vectors.

Each block covers neighbouring vertices, pre-aggregates their contributions by target and sends one
packed row to each other block. Most targets are local to the block, so little data is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from linkloom.functions.vector_blocks import (
    PostprocessFn,
    BlockLayout,
    multiply,
    vector_rows,
)
from linkloom.operators.matrix import CELL_KEY
from linkloom.operators.numbering import (
    VertexNumbering,
    by_block,
    cached_blocks,
    range_index,
    range_width,
)
from linkloom.session import BLOCK_TERMS, partitions_for, get_setting

# A block holds its cells in memory, so a cell counts as this many terms even if the vectors have fewer dimensions.
MIN_TERMS_PER_CELL = 16


@dataclass(frozen=True)
class BlockMatrix:
    """A matrix cached as ``blocks``. Create it with ``of``, and materialize results before exiting that context."""

    blocks: GroupedData
    layout: BlockLayout

    @classmethod
    @contextmanager
    def of(
        cls, numbering: VertexNumbering, encoded_matrix: DataFrame, dimensions: int = 1
    ) -> Iterator[BlockMatrix]:
        """Partition and cache a matrix of the encoded graph. Cells are assigned by column, or by row in hub columns."""
        graph = numbering.graph
        spark = encoded_matrix.sparkSession
        num_terms = graph.num_edges * max(dimensions, MIN_TERMS_PER_CELL)
        num_blocks = max(
            partitions_for(spark, graph.num_edges),
            math.ceil(num_terms / get_setting(spark, BLOCK_TERMS)),
        )
        width = range_width(graph.num_vertices, num_blocks)
        hot_vertices, _ = graph.hot_sources.split(numbering.table, "asin")
        hubs = sorted(row.number for row in hot_vertices.collect())

        block = when(col("col_id").isin(hubs), range_index("row_id", width)).otherwise(
            range_index("col_id", width)
        )
        cells = numbering.renumber(encoded_matrix).withColumn("block", block)
        # An all-null placeholder row adds no cell, but ensures that empty blocks still exist.
        placeholders = spark.range(num_blocks, numPartitions=1).selectExpr(
            "int(id) AS block"
        )
        partitioned = cells.unionByName(
            placeholders, allowMissingColumns=True
        ).repartitionById(num_blocks, "block")
        aggregated = partitioned.groupBy("block", *CELL_KEY).agg(
            F.sum("val").alias("val")
        )
        masked = aggregated.withColumns(
            {index: when(isnotnull("val"), col(index)) for index in CELL_KEY}
        )
        with cached_blocks(masked.sortWithinPartitions("row_id")) as blocks:
            yield cls(
                blocks,
                BlockLayout(
                    graph.num_vertices,
                    num_blocks,
                    width,
                    np.array(hubs, np.int64),
                    dimensions,
                ),
            )

    def iterate(
        self,
        vertices: DataFrame,
        start: Column,
        postprocess: PostprocessFn,
        step_count: int,
        with_previous: bool = False,
    ) -> DataFrame:
        """Return each vertex's ``number`` and ``vector`` after one or more matrix multiplications.

        ``start`` is the initial vector of the ``vertices``, which must have a ``number`` column.
        ``postprocess`` runs after each multiplication and must handle each vector independently.
        ``with_previous`` adds the previous iteration's vector as ``previous``.
        """
        layout = self.layout
        number = col("number").cast("bigint")
        hubs = self.layout.hubs.tolist()
        all_blocks = expr(f"sequence(0, {layout.blocks - 1})")
        block = array(range_index("number", layout.width))
        assigned = vertices.withColumn(
            "block", explode(when(number.isin(hubs), all_blocks).otherwise(block))
        )
        hub_slot = (
            layout.width + array_position(lit(hubs).cast("array<bigint>"), number) - 1
        )
        slot = (
            when(number.isin(hubs), hub_slot)
            .otherwise(number % layout.width)
            .cast("int")
        )
        # Compute the initial vectors after repartitioning, so vectors derived from ids are not shuffled.
        assigned = assigned.repartitionById(layout.blocks, "block")
        partials = assigned.select(
            "block", array(slot).alias("slots"), start.alias("values")
        ).groupBy("block")
        for step in range(1, step_count + 1):
            partials = self._times(
                partials,
                postprocess if step > 1 else None,
                with_previous and step == step_count,
            )
        return self.blocks.cogroup(partials).applyInArrow(
            lambda cells, vectors: vector_rows(
                cells["block"][0].as_py(), vectors, layout, postprocess, with_previous
            ),
            "number bigint, vector array<double>"
            + (", previous array<double>" if with_previous else ""),
        )

    def _times(
        self, partials: GroupedData, postprocess: PostprocessFn | None, keep: bool
    ) -> GroupedData:
        layout = self.layout
        schema = "block int, slots array<int>, values array<double>"
        cogrouped = self.blocks.cogroup(partials)
        messages = cogrouped.applyInArrow(
            lambda cells, vectors: multiply(cells, vectors, layout, postprocess, keep),
            schema,
        )
        return by_block(messages, layout.blocks)

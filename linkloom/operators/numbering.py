"""Number a graph's vertices so that vertices in the same community get consecutive numbers.

Range partitioning on these numbers keeps most edges within a partition, so only cross-partition
edges need a shuffle. The ordering affects performance only, never results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, collect_list, expr

from linkloom.functions.votes import (
    LabelPropagationConfig,
    build_label_messages,
    final_labels,
)
from linkloom.operators.graph import ENDPOINT_COLUMNS, Graph
from linkloom.operators.rows import add_row_numbers
from linkloom.operators.skew import NO_HOT_KEYS, HotKeys, lookup_join
from linkloom.session import partitions_for
from linkloom.sources.scratch import materialize
from linkloom.sources.steps import StepStore, scratch_steps

LABEL_PROPAGATION_ROUNDS = 8
# Unrelated communities may share a label, as long as a label has far fewer vertices than a range partition.
MIN_LABELS = 2**16 - 1
VERTICES_PER_LABEL = 256
# Each edge is held in memory at both endpoints, so it counts as this many rows when sizing partitions.
ROWS_PER_EDGE = 8


@dataclass(frozen=True)
class VertexNumbering:
    """A lookup ``table`` mapping each ``asin`` in the ``graph`` to a contiguous, zero-based ``number``."""

    graph: Graph
    table: DataFrame

    @classmethod
    def of(cls, graph: Graph, steps: StepStore = scratch_steps) -> VertexNumbering:
        """Detect communities by label propagation (Raghavan, Albert and Kumara) and store the numbering."""
        vertices = graph.codes.encode(
            graph.vertices.selectExpr("asin", "asin AS code"), "code"
        )
        return cls(
            graph, steps("numbers", partial(_number_vertices, graph, vertices)).frame
        )

    def renumber(self, encoded_matrix: DataFrame) -> DataFrame:
        """Replace vertex codes with vertex numbers in a matrix of the encoded graph."""
        cells = encoded_matrix
        encoded_graph = self.graph.coded
        for index_col, hot_keys in (
            ("col_id", encoded_graph.hot_sources),
            ("row_id", encoded_graph.hot_targets),
        ):
            lookup = self.graph.codes.encode(self.table, "asin").toDF(
                index_col, "number"
            )
            cells = (
                lookup_join(cells, lookup, index_col, hot=hot_keys)
                .withColumn(index_col, col("number"))
                .drop("number")
            )
        return cells.select(encoded_matrix.columns)

    def decode(
        self, frame: DataFrame, column: str, hot_keys: HotKeys | None = NO_HOT_KEYS
    ) -> DataFrame:
        """Map vertex numbers back to ids. If ``column`` may be skewed, pass ``hot_keys``, or None to detect them."""
        joined = lookup_join(
            frame, self.table.toDF("_id", column), column, hot=hot_keys
        )
        return joined.withColumn(column, col("_id")).select(frame.columns)


def range_width(num_values: int, count: int) -> int:
    """Return the width needed for ``count`` ranges to cover ``num_values`` values."""
    return max(1, math.ceil(num_values / count))


def range_index(column: str, width: int) -> Column:
    """Return the index of the range of size ``width`` that contains each value of ``column``."""
    return expr(f"int({column} DIV {width})")


def by_block(frame: DataFrame, count: int, column: str = "block") -> GroupedData:
    """Group rows by a block id below ``count``, with one partition per block."""
    return frame.repartitionById(count, column).groupBy(column)


@contextmanager
def cached_blocks(dealt: DataFrame) -> Iterator[GroupedData]:
    """Cache each block as one row of arrays. The input must be partitioned by ``block`` and have no nulls."""
    array_cols = (
        collect_list(name).alias(name) for name in dealt.columns if name != "block"
    )
    blocks = dealt.groupBy("block").agg(*array_cols).persist()
    try:
        # Materialize the cache, since later query plans only see its partitioning once it is populated.
        blocks.write.format("noop").mode("append").save()
        yield blocks.groupBy("block")
    finally:
        blocks.unpersist()


def _number_vertices(graph: Graph, vertices: DataFrame) -> DataFrame:
    sort_cols = ["code"]
    if partitions_for(vertices.sparkSession, graph.num_edges) > 1:
        labelled = vertices.join(_propagate_labels(graph.coded), "code", "left")
        vertices = labelled.withColumn("label", coalesce("label", "code"))
        sort_cols = ["label", "code"]
    number = (col("number") - 1).cast("int" if graph.num_vertices < 2**31 else "bigint")
    return add_row_numbers(vertices, sort_cols, "number").select(
        "asin", number.alias("number")
    )


def _propagate_labels(encoded_graph: Graph) -> DataFrame:
    """Return ``code`` and ``label`` for vertices that still have an edge after dropping hot vertices and self-loops."""
    edges = encoded_graph.edges.where("src != dst")
    for endpoint in ENDPOINT_COLUMNS:
        _, edges = encoded_graph.hot_vertices.split(edges, endpoint)
    num_blocks = partitions_for(
        edges.sparkSession, ROWS_PER_EDGE * encoded_graph.num_edges
    )
    config = LabelPropagationConfig(
        num_blocks, max(MIN_LABELS, encoded_graph.num_vertices // VERTICES_PER_LABEL)
    )
    symmetric_edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    partitioned_edges = symmetric_edges.withColumn(
        "block", expr(f"int(pmod(src, {num_blocks}))")
    ).repartitionById(num_blocks, "block")
    schema = "block int, sender int, labels binary"
    with cached_blocks(partitioned_edges) as blocks:
        messages = blocks.applyInArrow(
            lambda block: build_label_messages(block, None, config), schema
        )
        for _ in range(LABEL_PROPAGATION_ROUNDS - 1):
            cogrouped = blocks.cogroup(by_block(messages, num_blocks))
            messages = cogrouped.applyInArrow(
                lambda block, incoming: build_label_messages(block, incoming, config),
                schema,
            )
        cogrouped = blocks.cogroup(by_block(messages, num_blocks))
        labels = cogrouped.applyInArrow(
            lambda block, incoming: final_labels(block, incoming, config),
            "code long, label long",
        )
        return materialize(labels).frame

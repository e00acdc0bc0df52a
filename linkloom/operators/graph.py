"""Edge lists ``(src, dst)``, their vertices and their transition matrices.

Matrix columns are edge sources and rows are edge targets, so a matrix-vector product propagates
mass along the edges. Duplicate edges and self-loops are included unless stated otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, least, lit

from linkloom.functions.numeric import is_positive_finite
from linkloom.operators.cached_matrix import CachedMatrix
from linkloom.operators.codes import IdEncoding
from linkloom.operators.matrix import normalize
from linkloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    hot_keys_from_counts,
    lookup_join,
)
from linkloom.sources.scratch import StoredTable, materialize
from linkloom.sources.steps import StepStore, scratch_steps

ENDPOINT_COLUMNS = ["src", "dst"]


def complete_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with a null endpoint."""
    return edges.dropna(subset=ENDPOINT_COLUMNS)


def distinct_links(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, dropping self-loops and edges with a null endpoint."""
    return edges.where(col("src") != col("dst")).select(ENDPOINT_COLUMNS).distinct()


def weighted_edges(matrix: DataFrame) -> DataFrame:
    """Convert cells with a positive finite value to edges with a ``weight``."""
    valid_cells = matrix.where(is_positive_finite(col("val")))
    return valid_cells.selectExpr("col_id AS src", "row_id AS dst", "val AS weight")


def vertex_pairs(edges: DataFrame) -> DataFrame:
    """Count edges per vertex pair ``low <= high``: ``up`` from low to high, ``down`` in reverse."""
    return (
        complete_edges(edges)
        .groupBy(
            least(*ENDPOINT_COLUMNS).alias("low"),
            greatest(*ENDPOINT_COLUMNS).alias("high"),
        )
        .agg(expr("count_if(src <= dst) AS up"), expr("count_if(src > dst) AS down"))
    )


def symmetrize(edges: DataFrame) -> DataFrame:
    """Return each distinct edge and its reverse, without self-loops; ``mutual`` is true if the input had both."""
    pairs = vertex_pairs(edges.where(col("src") != col("dst")))
    return pairs.selectExpr(
        "stack(2, low, high, high, low) AS (src, dst)", "up > 0 AND down > 0 AS mutual"
    )


def aggregate_edges_by_group(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Aggregate edges by vertex group into ``src_group``, ``dst_group``, ``links`` and ``share``.

    ``groups`` has one row ``(asin, group)`` per vertex; edges with an unmatched endpoint are dropped.
    """
    joined = edges = complete_edges(edges)
    for endpoint, index_col in (("src", "col_id"), ("dst", "row_id")):
        group_lookup = groups.select(
            col("asin").alias(endpoint), col("group").alias(index_col)
        )
        joined = lookup_join(
            joined, group_lookup, endpoint, hot=find_hot_keys(edges, endpoint)
        )
    edge_counts = materialize(
        joined.groupBy("row_id", "col_id").agg(count("*").alias("links"))
    ).frame
    shares = normalize(edge_counts.withColumn("val", col("links")), "col")
    return shares.selectExpr(
        "col_id AS src_group", "row_id AS dst_group", "links", "val AS share"
    )


@dataclass(frozen=True)
class Graph:
    """A weighted edge list with statistics derived from a single pass: degrees, counts and hot keys."""

    edges: DataFrame
    index: StoredTable
    steps: StepStore = scratch_steps

    @classmethod
    def of(cls, edges: DataFrame, steps: StepStore = scratch_steps) -> Graph:
        """Build a graph from the ``edges`` with non-null endpoints. A missing ``weight`` column defaults to 1."""
        weight = col("weight") if "weight" in edges.columns else lit(1.0)
        edges = complete_edges(edges).select(*ENDPOINT_COLUMNS, weight.alias("weight"))
        endpoints = edges.selectExpr(
            "stack(2, src, 0, weight, dst, 1, 0D) AS (asin, is_target, weight)"
        )
        vertices = endpoints.groupBy("asin").agg(
            expr("sum(is_target) AS in_degree"),
            expr("sum(1 - is_target) AS out_degree"),
            expr("sum(weight) AS out_weight"),
        )
        index = steps(
            "vertices",
            lambda: vertices,
            sources=count_if(col("out_degree") > 0),
            targets=count_if(col("in_degree") > 0),
            edges=F.sum("in_degree"),
            edges_from_targets=expr("sum(if(in_degree > 0, out_degree, 0))"),
            max_in_degree=F.max("in_degree"),
            max_out_degree=F.max("out_degree"),
        )
        return cls(edges, index, steps)

    @property
    def vertices(self) -> DataFrame:
        """The vertex table: ``asin``, ``in_degree``, ``out_degree`` and ``out_weight``."""
        return self.index.frame

    @property
    def targets(self) -> DataFrame:
        """The vertices with at least one in-edge."""
        return self.vertices.where("in_degree > 0")

    @property
    def num_vertices(self) -> int:
        return self.index.rows

    @property
    def num_sources(self) -> int:
        return self.index.metrics["sources"]

    @property
    def num_targets(self) -> int:
        return self.index.metrics["targets"]

    @property
    def num_edges(self) -> int:
        return self.index.metrics["edges"] or 0

    @property
    def num_self_link_cells(self) -> int:
        """The number of stored cells in the default ``self_link_matrix``."""
        return (self.index.metrics["edges_from_targets"] or 0) + self.num_targets

    @property
    def max_in_degree(self) -> int:
        return self.index.metrics["max_in_degree"] or 0

    @property
    def max_out_degree(self) -> int:
        return self.index.metrics["max_out_degree"] or 0

    @cached_property
    def hot_sources(self) -> HotKeys:
        return hot_keys_from_counts(
            self.vertices, "asin", "out_degree", self.max_out_degree
        )

    @cached_property
    def hot_targets(self) -> HotKeys:
        return hot_keys_from_counts(
            self.vertices, "asin", "in_degree", self.max_in_degree
        )

    @cached_property
    def hot_vertices(self) -> HotKeys:
        """The hot keys by total degree (in-degree plus out-degree)."""
        degrees = self.vertices.selectExpr("asin", "in_degree + out_degree AS degree")
        return hot_keys_from_counts(
            degrees, "asin", "degree", self.max_in_degree + self.max_out_degree
        )

    @cached_property
    def codes(self) -> IdEncoding:
        return IdEncoding.of(self.vertices, self.steps)

    @cached_property
    def coded(self) -> Graph:
        """This graph with its ids encoded by ``codes``, for use in iterative algorithms."""
        index = replace(self.index, frame=self.codes.encode(self.vertices, "asin"))
        return Graph(self.codes.encode(self.edges, *ENDPOINT_COLUMNS), index)

    def with_ends(self, vertex_attrs: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``vertex_attrs`` to both edge endpoints on ``asin``, prefixing its columns with src_ and dst_."""
        edges = self.edges
        for endpoint, hot_keys in (
            ("src", self.hot_sources),
            ("dst", self.hot_targets),
        ):
            prefixed = vertex_attrs.toDF(
                *(
                    endpoint if name == "asin" else f"{endpoint}_{name}"
                    for name in vertex_attrs.columns
                )
            )
            edges = lookup_join(edges, prefixed, endpoint, how, hot_keys)
        return edges

    def adjacency_matrix(self) -> DataFrame:
        """Return a matrix with one cell per edge, containing its weight."""
        return self.edges.selectExpr("dst AS row_id", "src AS col_id", "weight AS val")

    def transition_matrix(self) -> DataFrame:
        """Return a matrix with one cell per edge: its weight divided by its source's total outgoing weight."""
        return self._shares(self.edges, self.vertices, "out_weight")

    def self_link_matrix(self, stochastic: bool = False) -> DataFrame:
        """Build the initial clustering matrix from the edges plus one extra self-loop per vertex.

        By default only vertices with in-edges have a column, which is divided by the in-degree
        plus one; columns then sum to 1 only on a symmetric graph. With ``stochastic`` every
        vertex has a column, normalized to sum to 1.
        """
        sources = self.vertices if stochastic else self.targets
        edges = self.edges.union(
            sources.selectExpr("asin AS src", "asin AS dst", "1D AS weight")
        )
        return self._shares(
            edges, sources, "out_weight + 1" if stochastic else "in_degree + 1"
        )

    def cached(self, matrix: DataFrame) -> CachedMatrix:
        """Prepare one of this graph's matrices for repeated multiplication, preserving a row for every vertex."""
        return CachedMatrix(matrix, self.num_edges, self.hot_sources, self.vertices)

    def _shares(
        self, edges: DataFrame, sources: DataFrame, divisor_expr: str
    ) -> DataFrame:
        divisors = sources.selectExpr("asin AS src", f"{divisor_expr} AS divisor")
        cells = lookup_join(edges, divisors, "src", hot=self.hot_sources)
        return cells.selectExpr(
            "dst AS row_id", "src AS col_id", "weight / divisor AS val"
        )

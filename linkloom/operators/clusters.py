"""Extract clusters from the rows of a flow matrix, or parse them from stored text lines.

Members are kept one per row throughout, so a cluster may be as large as the graph.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    percentile_approx,
    sort_array,
    struct,
)
from pyspark.sql.types import DataType

from linkloom.functions.hashing import set_fingerprint
from linkloom.functions.parsing import field, parse_count, parse_value, split_fields
from linkloom.operators.codes import IdEncoding
from linkloom.operators.numbering import VertexNumbering
from linkloom.operators.rows import add_row_numbers
from linkloom.operators.skew import (
    HotKeys,
    fanout_join,
    find_hot_keys,
    hot_keys_from_counts,
    lookup_join,
)
from linkloom.session import run_concurrently
from linkloom.sources import schemas
from linkloom.sources.scratch import StoredTable, materialize

MIN_CLUSTER_SIZE = 3
QUANTILE_ACCURACY = 10_000

MEMBER_COLUMNS = ["attractor", "asin", "size"]


@dataclass(frozen=True)
class Clusters:
    """Possibly overlapping clusters, defined by the distinct column sets of a matrix's rows.

    A cluster is identified by its ``attractor``, the smallest id among the rows with that set.
    """

    columns: DataFrame
    """Each member's ``asin`` and attributes, and the ``row_ids`` of its cells; a member may have several rows."""
    every_head: StoredTable
    """The ``attractor``, ``row_id`` and ``size`` of every cluster, before filtering by ``min_size``."""
    min_size: int

    @classmethod
    def of(cls, matrix: DataFrame, min_size: int = MIN_CLUSTER_SIZE) -> Clusters:
        """Extract clusters with at least ``min_size`` members. ``matrix`` must not contain duplicate cells."""
        return cls.of_columns(
            matrix.selectExpr("col_id AS asin", "array(row_id) AS row_ids"), min_size
        )

    @classmethod
    def of_columns(
        cls,
        columns: DataFrame,
        min_size: int,
        encoding: IdEncoding | VertexNumbering | None = None,
    ) -> Clusters:
        """Like ``of``, but for matrix ``columns``. Pass ``encoding`` if their ``row_ids`` are encoded."""
        rows = (
            _cells(columns)
            .groupBy("row_id")
            .agg(set_fingerprint(col("asin")).alias("members"))
        )
        rows = rows.withColumn("attractor", col("row_id"))
        rows = encoding.decode(rows, "attractor") if encoding else rows
        attractors = rows.groupBy("members").agg(
            F.min(struct("attractor", "row_id")).alias("first")
        )
        return cls(
            columns,
            materialize(
                attractors.select("first.*", "members.size"), largest=F.max("size")
            ),
            min_size,
        )

    @property
    def heads(self) -> DataFrame:
        """The ``attractor`` and ``size`` of each cluster."""
        return self._large(self.every_head.frame).drop("row_id")

    def members(self) -> DataFrame:
        """Return ``attractor``, ``asin``, ``size`` and any extra attributes for each member of each cluster."""
        attractors = self._large(self.every_head.frame)
        hot_keys = hot_keys_from_counts(
            attractors, "row_id", "size", self.every_head.metrics["largest"]
        )
        members = lookup_join(_cells(self.columns), attractors, "row_id", hot=hot_keys)
        return members.select(
            *MEMBER_COLUMNS, *members.drop("row_id", *MEMBER_COLUMNS).columns
        )

    def hot_members(self) -> HotKeys:
        """Estimate which products are in enough clusters to be hot keys, without computing ``members``."""
        return find_hot_keys(_cells(self.columns), "asin")

    def titled(self, nodes: DataFrame) -> Clusters:
        """Add a ``cluster_no`` and join in each member's ``title``, producing one member per node row.

        Clusters are numbered before filtering by size. Their ``size`` is then recomputed, so members
        missing from ``nodes`` can leave a cluster below the minimum. ``member_count`` is the original size.
        """
        numbered, columns = run_concurrently(
            nodes.sparkSession,
            lambda: add_row_numbers(self.every_head.frame, ["attractor"], "cluster_no"),
            lambda: materialize(
                fanout_join(self.columns, nodes.select("asin", "title"), "asin")
            ).frame,
        )
        sizes = _cells(columns).groupBy("row_id").agg(count("*").alias("size"))
        attractors = (
            self._large(numbered)
            .withColumnRenamed("size", "member_count")
            .join(sizes, "row_id")
        )
        return Clusters(
            columns, materialize(attractors, largest=F.max("size")), min_size=0
        )

    def summary(self) -> DataFrame:
        """Return one row with ``clusters``, ``mean_size``, ``max_size`` and ``covered`` (distinct member count)."""
        member_count = self.members().agg(count_distinct("asin")).scalar()
        size_stats = self.heads.selectExpr(
            "count(*) AS clusters", "avg(size) AS mean_size", "max(size) AS max_size"
        )
        return size_stats.withColumn("covered", member_count)

    def _large(self, attractors: DataFrame) -> DataFrame:
        return attractors.where(col("size") >= self.min_size)


def nest_members(titled_members: DataFrame) -> DataFrame:
    """Collect each cluster's ids and titles into a sorted ``members`` array, which must fit in a task's memory."""
    members = sort_array(collect_list(struct("asin", "title"))).alias("members")
    return titled_members.groupBy("cluster_no", "attractor", "size").agg(members)


def parse_cluster_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``line_no``, ``cluster_id``, ``size`` and ``members``. Malformed fields become null."""
    return lines.withColumn("fields", split_fields("line_text")).select(
        "line_no",
        field("fields", 0).alias("cluster_id"),
        parse_count(field("fields", 1)).alias("size"),
        parse_value(
            field("fields", 2), DataType.fromDDL(schemas.CLUSTER_MEMBERS)
        ).alias("members"),
    )


def size_quantiles(clusters: DataFrame) -> DataFrame:
    """Return one row of cluster size statistics: count, exact min and max, approximate quartiles and mean."""
    stats = clusters.agg(
        count("size").alias("clusters"),
        F.min("size").alias("min_size"),
        percentile_approx("size", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"),
        F.max("size").alias("max_size"),
        avg("size").alias("mean_size"),
    )
    quartiles = ("q[0] AS q25", "q[1] AS q50", "q[2] AS q75")
    return stats.selectExpr("clusters", "min_size", *quartiles, "max_size", "mean_size")


def strongest_attractors(matrix: DataFrame) -> DataFrame:
    """Assign each column a ``group``: the row with its maximum value, breaking ties by smallest row id."""
    max_cell = F.min(struct((0 - col("val")).alias("weakness"), "row_id"))
    return (
        matrix.dropna()
        .groupBy(col("col_id").alias("asin"))
        .agg(max_cell["row_id"].alias("group"))
    )


def _cells(columns: DataFrame) -> DataFrame:
    return columns.withColumn("row_id", explode("row_ids")).drop("row_ids")

"""Cluster similar items that share a bucket, using only DataFrame operations.

All-pairs comparison within a bucket is quadratic when many items are similar. To reduce the cost,
a few likely pairs are verified first, which merges most of each cluster. After that, only pairs
from different clusters can change the result, and all of those are checked. The resulting clusters
are the same as if every pair in every bucket had been verified.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    struct,
    when,
    xxhash64,
)

from linkloom.llm.tables import (
    is_broadcastable,
    keep,
    skew_safe_join,
    with_join_hint,
    rename_columns,
)
from linkloom.session import partitions_for
from linkloom.sources.scratch import StoredTable, discard

TILE_KEY = ["bucket", "low", "high"]
PART_LOAD = 4096
ROWS_PER_TILED_ROW = 10


def cluster_linked_items(
    items: StoredTable,
    known_links: DataFrame,
    find_links: Callable[[DataFrame], DataFrame],
) -> StoredTable:
    """Return the ``node`` and cluster ``label`` of every item linked to another item in one of its buckets.

    ``items`` has a ``node``, a short array of ``buckets``, a fixed-size ``sketch`` and a ``load``
    (the item's processing cost, usually 1). Its ``members`` metric is the total length of the arrays.
    ``known_links`` is any set of links ``a, b`` and affects only performance. ``find_links`` receives
    the remaining tiles and returns enough links to connect all linked items within them.
    """
    initial_labels = connected_components(known_links)
    unresolved_members = _split_unresolved_buckets(items, initial_labels)
    new_links = keep(find_links(_build_tiles(unresolved_members)))
    discard(unresolved_members)
    if not new_links.rows:
        return initial_labels
    final_labels = connected_components(
        initial_labels.frame.where("node != label")
        .selectExpr("label AS a", "node AS b")
        .union(new_links.frame)
    )
    discard(initial_labels, new_links)
    return final_labels


def join_candidate_pairs(
    tiles: DataFrame, may_match: Callable[[Column, Column], Column], how: str
) -> DataFrame:
    """Self-join tiles as ``one`` and ``other``, pairing members of different clusters whose sketches may match."""
    conditions = [f"one.{name} = other.{name}" for name in TILE_KEY]
    conditions += [
        "one.part + other.part = one.low + one.high",
        "one.label != other.label",
    ]
    on = [*map(expr, conditions), may_match(col("one.sketch"), col("other.sketch"))]
    return tiles.alias("one").join(tiles.alias("other").hint("merge"), on, how)


def with_contents(pairs: StoredTable, items: StoredTable) -> DataFrame:
    """Join the distinct ``pairs`` ``a, b`` to ``items``, adding their ``content`` as ``content_a`` and ``content_b``."""

    def join_content(node_col: str) -> DataFrame:
        contents = StoredTable(
            items.frame.select("node", "content").toDF(node_col, f"content_{node_col}"),
            items.metrics,
        )
        return (
            contents.frame.join(with_join_hint(pairs), node_col)
            if is_broadcastable(pairs)
            else skew_safe_join(pairs.frame, contents, node_col)
        )

    return join_content("a").join(join_content("b").hint("merge"), ["a", "b"])


def connected_components(links: DataFrame) -> StoredTable:
    """Return each ``node`` in the ``links`` ``a, b`` with its component's representative node as ``label``.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours,
    so a chain of n nodes takes about log n iterations.
    """
    edges = keep(links.select(_canonical_pair("a", "b")))
    label_mappings = []
    while edges.rows or not label_mappings:
        endpoints = edges.frame.select(
            explode(array("a", "b")).alias("node"), _node_sort_key("a").alias("rank")
        )
        label_mappings.append(
            keep(
                endpoints.groupBy("node").agg(F.min("rank")["node"].alias("label")),
                2 * edges.rows,
            )
        )
        labelled_edges = edges.frame
        for node_col in "ab":
            labelled_edges = skew_safe_join(
                labelled_edges,
                rename_columns(label_mappings[-1], node_col, f"label_{node_col}"),
                node_col,
            )
        contracted_edges = (
            labelled_edges.where("label_a != label_b")
            .select(_canonical_pair("label_a", "label_b"))
            .distinct()
        )
        previous_edges = edges
        edges = keep(contracted_edges, edges.rows)
        discard(previous_edges)
    labels = label_mappings[0].frame
    for mapping in label_mappings[1:]:
        joined_labels = labels.join(
            with_join_hint(rename_columns(mapping, "label", "later")), "label", "left"
        )
        labels = joined_labels.selectExpr("node", "coalesce(later, label) AS label")
    result = keep(labels, label_mappings[0].rows)
    discard(edges, *label_mappings)
    return result


def _node_sort_key(node: str) -> Column:
    return struct(xxhash64(node).alias("hash"), col(node).alias("node"))


def _canonical_pair(left_col: str, right_col: str) -> list[Column]:
    sort_keys = _node_sort_key(left_col), _node_sort_key(right_col)
    return [
        least(*sort_keys)["node"].alias("a"),
        greatest(*sort_keys)["node"].alias("b"),
    ]


def _split_unresolved_buckets(items: StoredTable, labels: StoredTable) -> StoredTable:
    """Hash-partition the members of buckets containing multiple clusters into parts of bounded size.

    When a bucket has multiple parts, the last ones are reserved for its largest cluster.
    """
    labelled_items = items.frame.join(
        with_join_hint(labels), "node", "left"
    ).withColumn("label", coalesce("label", "node"))
    members = labelled_items.withColumn("bucket", explode("buckets")).drop("buckets")
    member_count = items.metrics["members"] or 0
    largest_cluster = F.max(struct("load", "label"))
    total_load = F.sum("load")
    buckets = (
        members.groupBy("bucket", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
    )
    layouts = buckets.agg(
        largest_cluster["label"].alias("major"),
        ceil((total_load - largest_cluster["load"]) / PART_LOAD).alias("minor_parts"),
        when(total_load > PART_LOAD, ceil(largest_cluster["load"] / PART_LOAD))
        .otherwise(0)
        .alias("major_parts"),
    )
    unresolved_buckets = keep(layouts.where("minor_parts > 0"), member_count)
    part = expr(
        """CASE WHEN label = major AND major_parts > 0 THEN minor_parts + pmod(xxhash64(node), major_parts)
                ELSE pmod(xxhash64(node), minor_parts) END AS part"""
    )
    partitioned_members = (
        skew_safe_join(members, unresolved_buckets, "bucket")
        .select("*", part)
        .drop("major", "load")
    )
    tiled_row_count = expr("sum(minor_parts + if(part < minor_parts, major_parts, 0))")
    return keep(partitioned_members, member_count, tiled_rows=tiled_row_count)


def _build_tiles(unresolved_members: StoredTable) -> DataFrame:
    """Build a tile for each pair of parts ``low <= high`` in a bucket, unless both belong to its largest cluster."""
    paired_parts = expr(
        "explode(sequence(0, minor_parts + if(part < minor_parts, major_parts, 0) - 1))"
    )
    tiles = unresolved_members.frame.withColumn("partner", paired_parts).selectExpr(
        "bucket",
        "least(part, partner) AS low",
        "greatest(part, partner) AS high",
        "part",
        "node",
        "label",
        "sketch",
    )
    estimated_rows = (
        unresolved_members.metrics["tiled_rows"] or 0
    ) * ROWS_PER_TILED_ROW
    return tiles.repartition(
        partitions_for(tiles.sparkSession, estimated_rows), *TILE_KEY
    )

"""Compute the connected components of a graph."""

from __future__ import annotations

import random
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from linkloom.functions.stars import stars
from linkloom.operators.codes import IdEncoding
from linkloom.operators.graph import ENDPOINT_COLUMNS, complete_edges
from linkloom.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    hot_keys_from_counts,
    lookup_join,
)
from linkloom.sources.scratch import StoredTable, discard, materialize


def connected_components(
    edges: DataFrame, extra_ids: DataFrame | None = None
) -> DataFrame:
    """Return each id's ``component``, identified by its smallest id, and that component's ``size``.

    Edges are treated as undirected, and ``extra_ids`` without edges become singleton components.
    Uses randomized contraction (Bögeholz, Brand and Todor), which shrinks even a long chain by a
    constant factor per iteration. Before each iteration, every task reduces its local edges to stars.
    """
    edges = complete_edges(edges).select(ENDPOINT_COLUMNS)
    ids = edges.selectExpr("explode(array(src, dst)) AS asin")
    ids = ids if extra_ids is None else ids.union(extra_ids.select("asin").dropna())
    encoding = IdEncoding.of(materialize(ids.distinct()).frame)

    pairs = _contract_to_stars(
        encoding.encode(edges, *ENDPOINT_COLUMNS), _permutation_mask(0)
    )
    merges = []
    while pairs.rows:
        merges.append(_representatives(pairs.frame, _permutation_mask(len(merges))))
        previous = pairs
        pairs = _contract_to_stars(
            _contract(pairs.frame, merges[-1]), _permutation_mask(len(merges))
        )
        discard(previous)

    initial_labels = encoding.encode(
        encoding.ids.selectExpr("asin", "asin AS label"), "label"
    )
    labels = materialize(_final_labels(initial_labels, merges)).frame
    discard(pairs, *merges)
    components = labels.groupBy("label").agg(
        F.min("asin").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels, components, "label").drop("label")


def _permutation_mask(iteration: int) -> int:
    """Return a deterministic XOR mask that permutes the vertex order for this iteration."""
    return random.Random(iteration).getrandbits(63)


def _contract_to_stars(edges: DataFrame, mask: int) -> StoredTable:
    return materialize(
        edges.mapInArrow(partial(stars, mask=mask), "src bigint, dst bigint")
    )


def _representatives(edges: DataFrame, mask: int) -> StoredTable:
    """Set each vertex's ``label`` to the minimum of itself and its neighbours in the permuted order."""
    keys = edges.select(
        explode(array(*ENDPOINT_COLUMNS)).alias("asin"),
        col("src").bitwiseXOR(mask).alias("key"),
    )
    labels = keys.groupBy("asin").agg(
        F.min("key").bitwiseXOR(mask).alias("label"), count("*").alias("degree")
    )
    return materialize(labels, max_degree=F.max("degree"))


def _contract(edges: DataFrame, merge: StoredTable) -> DataFrame:
    hot_keys = _hot_vertices(merge)
    for endpoint in ENDPOINT_COLUMNS:
        labels = merge.frame.selectExpr(f"asin AS {endpoint}", "label")
        edges = (
            lookup_join(edges, labels, endpoint, hot=hot_keys)
            .withColumn(endpoint, col("label"))
            .drop("label")
        )
    return (
        edges.where("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _final_labels(initial_labels: DataFrame, merges: list[StoredTable]) -> DataFrame:
    """Compose the label mappings in reverse order, starting with the last and smallest.

    A vertex's label is only assigned to its neighbours, so vertex degrees identify the hot keys.
    """
    steps = [
        (initial_labels, NO_HOT_KEYS),
        *((merge.frame.drop("degree"), _hot_vertices(merge)) for merge in merges),
    ]
    resolved, _ = steps.pop()
    for merge, hot_keys in reversed(steps):
        joined = lookup_join(
            merge, resolved.toDF("label", "final"), "label", "left", hot_keys
        )
        resolved = joined.selectExpr("asin", "coalesce(final, label) AS label")
    return resolved


def _hot_vertices(merge: StoredTable) -> HotKeys:
    return hot_keys_from_counts(
        merge.frame, "asin", "degree", merge.metrics["max_degree"]
    )

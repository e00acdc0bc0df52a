"""Additional link analysis algorithms: stationary PageRank, personalized PageRank and HITS."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from linkloom.operators.block_matrix import BlockMatrix
from linkloom.operators.cached_matrix import CachedMatrix
from linkloom.operators.graph import Graph
from linkloom.operators.matrix import divide, scale, transpose
from linkloom.operators.numbering import VertexNumbering
from linkloom.operators.pagerank import DAMPING, damped_matrix
from linkloom.sources.scratch import checkpoint, materialize
from linkloom.sources.steps import batch_steps

PASSES_PER_PLAN = 3


def stationary_ranks(
    graph: Graph, damping: float = DAMPING, max_error: float = 1e-3
) -> DataFrame:
    """Compute the PageRank of every vertex with a total (L1) error of at most ``max_error``.

    The walk teleports uniformly, both at random and from dangling vertices, so no rank is lost. The
    teleported mass only scales the solution, so every step adds a constant and needs no global sum.
    """
    if not (damping < 1 and 0 < max_error <= 1):
        raise ValueError(
            "A stated accuracy needs damping below 1 and max_error between 0 and 1"
        )
    step_limit = 2 * math.ceil(math.log(4 / max_error / (1 - damping)) / (1 - damping))
    num_vertices = max(graph.num_vertices, 1)
    teleport = 1 - damping * graph.num_sources / num_vertices
    delta = col("val") - col("old")
    numbering = VertexNumbering.of(graph)
    vector = numbering.table.selectExpr("number", "1D AS val")
    with BlockMatrix.of(numbering, damped_matrix(graph.coded, damping)) as matrix:
        for batch in batch_steps(step_limit):
            updated = matrix.iterate(
                vector,
                array("val"),
                lambda sums: sums + teleport,
                len(batch),
                with_previous=True,
            )
            vector = updated.selectExpr(
                "number", "vector[0] AS val", "previous[0] AS old"
            )
            stored = checkpoint(
                vector,
                total=F.sum("old"),
                gained=F.sum(delta),
                changed=F.sum(F.abs(delta)),
            )
            total, net_delta, l1_delta = (
                stored.metrics[name] or 0 for name in ("total", "gained", "changed")
            )
            # Subtracting the net rank gain makes the last step an exact PageRank iteration, whose
            # delta is at most ``damping`` times the previous one. This bounds the remaining error.
            excess = net_delta / num_vertices
            vector = stored.frame.select("number", (col("val") - excess).alias("val"))
            if (l1_delta + abs(net_delta)) * damping / (
                1 - damping
            ) <= max_error * total:
                return numbering.decode(
                    divide(vector, total).toDF("asin", "pagerank"), "asin"
                )
            vector = scale(vector, teleport / (teleport - excess))
    raise ArithmeticError(
        f"The ranks did not come within {max_error} in {step_limit} steps"
    )


def personalized_ranks(
    graph: Graph, start_ids: DataFrame, damping: float = DAMPING, step_count: int = 10
) -> DataFrame:
    """Compute personalized PageRank with ``start_ids``, which must be distinct, as the teleport set.

    Only walks without teleports are propagated, so only reachable ids are processed. The score
    is the sum over walk lengths, each weighted by the mass that teleported that many steps earlier.
    """
    teleport_set = materialize(start_ids.select("asin"))
    walks, survival_probs = (
        teleport_set.frame.withColumn("after_0", lit(1 / max(teleport_set.rows, 1))),
        [],
    )
    ids = graph.vertices.select("asin").union(teleport_set.frame)
    with CachedMatrix(
        damped_matrix(graph, damping), graph.num_edges, graph.hot_sources, ids
    ) as matrix:
        for batch in batch_steps(step_count):
            for step in batch:
                walks = matrix.times(
                    walks.withColumn(f"after_{step}", col(f"after_{step - 1}")),
                    [f"after_{step}"],
                )
            totals = {f"after_{step}": F.sum(f"after_{step}") for step in batch}
            stored = checkpoint(walks, **totals)
            walks = stored.frame
            survival_probs += [stored.metrics[name] or 0.0 for name in totals]
    score = sum(
        col(f"after_{steps}") * weight
        for steps, weight in enumerate(_last_teleport_distribution(survival_probs))
    )
    return walks.fillna(0.0).select("asin", score.alias("score")).where("score > 0")


def hubs_and_authorities(graph: Graph, passes: int = 10) -> DataFrame:
    """Compute Kleinberg's HITS hub and authority scores, each normalized to sum to 1."""
    if passes < 1:
        raise ValueError("passes must be at least 1")
    matrix = graph.coded.adjacency_matrix()
    hubs = graph.coded.vertices.selectExpr("asin", "1D AS val")
    with (
        CachedMatrix(matrix, graph.num_edges, graph.coded.hot_sources) as forward,
        CachedMatrix(
            transpose(matrix), graph.num_edges, graph.coded.hot_targets
        ) as backward,
    ):
        # Before the last pass, normalization is needed only to prevent numeric overflow.
        for batch in batch_steps(passes - 1, PASSES_PER_PLAN):
            for _ in batch:
                hubs = backward.times(forward.times(hubs))
            hubs = _normalize_vector(hubs)
        authorities = _normalize_vector(forward.times(hubs))
        hubs = _normalize_vector(backward.times(authorities))
    scores = hubs.toDF("asin", "hub").join(
        authorities.toDF("asin", "authority"), "asin", "full"
    )
    return graph.codes.decode(scores.fillna(0.0), "asin")


def _last_teleport_distribution(survival_probs: list[float]) -> list[float]:
    """Return teleport probabilities 0, 1, ... steps before the end, given those of surviving 1, 2, ... steps."""
    teleport_probs = [1.0]
    for _ in survival_probs:
        surviving_mass = sum(
            teleport * survival
            for teleport, survival in zip(teleport_probs, survival_probs)
        )
        teleport_probs.insert(0, 1 - surviving_mass)
    return teleport_probs


def _normalize_vector(vector: DataFrame) -> DataFrame:
    stored = checkpoint(vector, total=F.sum("val"))
    return divide(stored.frame, stored.metrics["total"])

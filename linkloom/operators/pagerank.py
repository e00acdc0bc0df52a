"""PageRank by power iteration over the vertices that have in-edges.

A vertex keeps a rank only while a ranked vertex links to it, and the rank of dangling vertices
is lost until the final normalization. See ``walks`` for variants that conserve rank mass.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from linkloom.functions.numeric import is_positive_finite
from linkloom.operators.cached_matrix import CachedMatrix
from linkloom.operators.graph import Graph
from linkloom.operators.matrix import divide, multiply_vector, scale
from linkloom.operators.skew import lookup_join
from linkloom.sources.scratch import checkpoint, materialize, create_literal_df
from linkloom.sources.steps import StepStore, checkpoint_steps, batch_steps

log = logging.getLogger(__name__)

# Default PageRank settings. A run converges once every rank changes by less than TOLERANCE / n.
DAMPING = 0.85
MAX_STEPS = 7
TOLERANCE = 0.15
# Steps per query plan. Each extra step widens the rows that later steps shuffle.
CONVERGENCE_CHECK_INTERVAL = 4

TRACE_SCHEMA = "damping double, step int, vertices bigint, rank_sum double, max_diff double, converged boolean"


@dataclass(frozen=True)
class PageRankResult:
    """The result of a PageRank run."""

    ranks: DataFrame
    """``asin`` and ``pagerank``, normalized to sum to 1."""
    converged: bool
    vectors: Sequence[DataFrame]
    """The unnormalized ranks after each step, keyed by vertex code."""
    max_diffs: Sequence[float | None]
    """The maximum absolute rank change in each step."""

    @property
    def steps_run(self) -> int:
        return len(self.vectors)


def validate_damping(damping: float) -> None:
    """Raise ``ValueError`` if the damping factor is outside [0, 1]."""
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")


def damped_matrix(graph: Graph, damping: float = DAMPING) -> DataFrame:
    """Return the transition matrix scaled so that every column sums to ``damping``."""
    validate_damping(damping)
    return scale(graph.transition_matrix(), damping)


def uniform_start(graph: Graph) -> DataFrame:
    """Build a uniform initial rank vector over the vertices with in-edges."""
    return graph.targets.select(
        "asin", lit(_divide_by_vertex_count(1, graph.num_targets)).alias("val")
    )


def warm_start(graph: Graph, scores: DataFrame) -> DataFrame:
    """Build an initial vector summing to 1 from positive finite ``scores``, falling back to the uniform rank."""
    previous_scores = scores.where(is_positive_finite(col("val"))).selectExpr(
        "asin", "val AS earlier"
    )
    joined = uniform_start(graph).join(previous_scores, "asin", "left")
    initial_ranks = materialize(
        joined.selectExpr("asin", "coalesce(earlier, val) AS val"), total=F.sum("val")
    )
    return divide(initial_ranks.frame, initial_ranks.metrics["total"])


def run_pagerank(
    graph: Graph,
    damping: float = DAMPING,
    max_steps: int = MAX_STEPS,
    initial_ranks: DataFrame | None = None,
    steps: StepStore | None = None,
) -> PageRankResult:
    """Iterate until the ranks converge or ``max_steps`` is reached.

    ``initial_ranks`` has one rank per target and defaults to uniform. If ``steps`` is given, it stores
    the initial vector, the damped matrix and every step; otherwise several steps run as one query plan.
    """
    if max_steps < 1:
        raise ValueError("max_steps must be at least 1")
    vector = graph.codes.encode(
        uniform_start(graph) if initial_ranks is None else initial_ranks, "asin"
    )
    matrix = damped_matrix(graph.coded, damping)
    if steps:
        vector, matrix = (
            steps("start", lambda: vector).frame,
            steps("matrix", lambda: matrix).frame,
        )
    teleport, tolerance = (
        _divide_by_vertex_count(value, graph.num_targets)
        for value in (1 - damping, TOLERANCE)
    )
    vectors, max_diffs = [], []
    with graph.coded.cached(matrix) as cached_matrix:
        batches = batch_steps(max_steps, 1 if steps else CONVERGENCE_CHECK_INTERVAL)
        for new_vector, total, max_diff in _advance(
            cached_matrix, vector, batches, teleport, steps or checkpoint_steps
        ):
            vectors.append(new_vector)
            max_diffs.append(max_diff)
            if converged := (max_diff or 0) < tolerance:
                break
    return PageRankResult(
        _to_ranks(graph, new_vector, total), converged, vectors, max_diffs
    )


def rank_history(graph: Graph, result: PageRankResult) -> DataFrame:
    """Union the rank vectors of a run, keyed by product id and ``step``."""
    step_vectors = (
        vector.withColumn("step", lit(step))
        for step, vector in enumerate(result.vectors, 1)
    )
    return graph.codes.decode(reduce(DataFrame.union, step_vectors), "asin")


def rank_in_fixed_steps(
    graph: Graph, damping: float = DAMPING, step_count: int = 3
) -> DataFrame:
    """Run PageRank for exactly ``step_count`` steps, without checking for convergence."""
    if step_count < 1:
        raise ValueError("step_count must be at least 1")
    vector = uniform_start(graph.coded)
    teleport = _divide_by_vertex_count(1 - damping, graph.num_targets)
    with CachedMatrix(
        damped_matrix(graph.coded, damping), graph.num_edges, graph.coded.hot_sources
    ) as cached_matrix:
        for batch in batch_steps(step_count):
            for _ in batch:
                vector = cached_matrix.times(vector).withColumn(
                    "val", col("val") + teleport
                )
            stored = materialize(vector, total=F.sum("val"))
            vector = stored.frame
    return _to_ranks(graph, vector, stored.metrics["total"])


def single_step(
    matrix: DataFrame, vector: DataFrame, num_vertices: int, damping: float = DAMPING
) -> DataFrame:
    """Run one step with a damped matrix, returning ``asin``, ``val`` and the absolute ``change`` from any old value."""
    validate_damping(damping)
    product = multiply_vector(matrix, vector).join(
        vector.selectExpr("asin", "val AS old"), "asin", "left"
    )
    new_rank = col("val") + _divide_by_vertex_count(1 - damping, num_vertices)
    return product.select(
        "asin", new_rank.alias("val"), F.abs(new_rank - col("old")).alias("change")
    )


def normalize_ranks(vector: DataFrame) -> DataFrame:
    """Normalize a vector into ranks that sum to 1. A zero sum yields nulls."""
    return divide(vector, vector.agg(F.sum("val")).scalar()).withColumnRenamed(
        "val", "pagerank"
    )


def join_nodes(ranks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Inner join node rows to their ranks. Ids without a node are dropped, and ranks are not renormalized."""
    attribute_cols = [name for name in nodes.columns if name != "asin"]
    return lookup_join(nodes, ranks, "asin").select("asin", "pagerank", *attribute_cols)


def convergence_trace(
    graph: Graph, dampings: Sequence[float], step_count: int = MAX_STEPS
) -> DataFrame:
    """Report the vertex count, total rank and maximum change per step and damping factor.

    Each factor's ranks are a column of the same DataFrame, so each step reads the matrix only once.
    """
    factors = {f"run{i}": float(damping) for i, damping in enumerate(dampings)}
    n = graph.num_targets
    damped_ranks = {
        name: col(name) * d + _divide_by_vertex_count(1 - d, n)
        for name, d in factors.items()
    }
    totals = {f"sum_{name}": F.sum(name) for name in factors}
    max_diffs = {
        f"diff_{name}": expr(f"max(abs({name} - old_{name}))") for name in factors
    }
    vectors = uniform_start(graph.coded).selectExpr(
        "asin", *(f"val AS {name}" for name in factors)
    )
    trace = []
    with graph.coded.cached(graph.coded.transition_matrix()) as cached_matrix:
        for step in range(1, step_count + 1):
            product = cached_matrix.times(
                vectors.withColumns({f"old_{name}": col(name) for name in factors}),
                factors,
            )
            stored = checkpoint(
                product.dropna().withColumns(damped_ranks), **totals, **max_diffs
            )
            vectors = stored.frame.select("asin", *factors)
            for name, damping in factors.items():
                total, diff = (
                    stored.metrics[f"sum_{name}"],
                    stored.metrics[f"diff_{name}"],
                )
                converged = diff is not None and diff < _divide_by_vertex_count(
                    TOLERANCE, n
                )
                trace.append((damping, step, stored.rows, total, diff, converged))
    return create_literal_df(graph.edges.sparkSession, trace, TRACE_SCHEMA)


def compare_ranks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``old_rank``, ``new_rank`` and their ``ratio`` for each id in either input."""
    joined = old.selectExpr("asin", "pagerank AS old_rank").join(
        new.selectExpr("asin", "pagerank AS new_rank"), "asin", "full"
    )
    return joined.withColumn("ratio", try_divide("new_rank", "old_rank"))


def _advance(
    matrix: CachedMatrix,
    vector: DataFrame,
    batches: Sequence[range],
    teleport: float,
    steps: StepStore,
) -> Iterator[tuple[DataFrame, float | None, float | None]]:
    """Yield the rank vector, its sum and its maximum change after each step.

    The steps of a batch are stored together, one column per step, with null for vertices that no
    longer have a rank. This lets a run stop at any step without recomputing it.
    """
    for batch in batches:
        state, metrics = vector.toDF("asin", f"after_{batch[0] - 1}"), {}
        for step in batch:
            prev_col = f"after_{step - 1}"
            curr_col = f"after_{step}"
            product = matrix.times(
                state.withColumn(curr_col, col(prev_col)), [curr_col]
            )
            state = product.withColumn(curr_col, col(curr_col) + teleport)
            metrics[f"ranked_{step}"], metrics[f"total_{step}"] = count(
                curr_col
            ), F.sum(curr_col)
            metrics[f"max_diff_{step}"] = expr(f"max(abs({curr_col} - {prev_col}))")
        stored = steps(f"step={batch[-1]}", lambda: state, **metrics)
        for step in batch:
            num_ranked, total, max_diff = (
                stored.metrics[f"{name}_{step}"]
                for name in ("ranked", "total", "max_diff")
            )
            log.info(
                "Step %d: %d ranked vertices, largest change %.3g",
                step,
                num_ranked,
                max_diff or 0,
            )
            vector = stored.frame.selectExpr("asin", f"after_{step} AS val").dropna()
            yield vector, total, max_diff


def _to_ranks(graph: Graph, vector: DataFrame, total: float | None) -> DataFrame:
    return graph.codes.decode(divide(vector, total), "asin").withColumnRenamed(
        "val", "pagerank"
    )


def _divide_by_vertex_count(value: float, num_vertices: int) -> float:
    return value / max(num_vertices, 1)

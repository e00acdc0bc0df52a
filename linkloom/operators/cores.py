"""K-core decomposition: compute the core number of each vertex in a graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from linkloom.operators.cached_matrix import CachedMatrix
from linkloom.operators.components import connected_components
from linkloom.operators.graph import ENDPOINT_COLUMNS, Graph, symmetrize
from linkloom.operators.skew import HotKeys, lookup_join
from linkloom.sources.scratch import StoredTable, checkpoint, discard, materialize
from linkloom.sources.steps import STEPS_PER_PLAN

PLANS_BEFORE_CASCADING = 3
# Each local step has a fixed overhead, so only large graphs may run many of them instead of a full plan.
EDGES_PER_LOCAL_STEP = 100_000
MAX_LOCAL_STEPS = 128


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return each non-isolated vertex's ``core``: the largest k such that it is in a subgraph of minimum degree k.

    Direction, duplicate edges and self-loops are ignored. Each vertex's upper bound starts at its degree
    and is lowered to the h-index of its neighbours' bounds until convergence (Montresor, De Pellegrini
    and Miorandi). After the first steps few bounds still change, so in a large graph only the neighbours
    of updated vertices are re-evaluated. If convergence is slow, cascading updates are applied in bulk.
    """
    graph = Graph.of(materialize(symmetrize(edges).select(ENDPOINT_COLUMNS)).frame)
    bounds = graph.coded.vertices.selectExpr("asin", "out_degree AS core")
    local_steps = min(graph.num_edges // EDGES_PER_LOCAL_STEP, MAX_LOCAL_STEPS)
    with graph.coded.cached(graph.coded.adjacency_matrix()) as adjacency:
        for plan_no in count(1):
            for _ in range(STEPS_PER_PLAN):
                bounds = _tighten_bounds(adjacency, bounds.select("asin", "core"))
            state = checkpoint(bounds, falling=expr("count_if(core < old)"))
            if not state.metrics["falling"]:
                return graph.codes.decode(state.frame.select("asin", "core"), "asin")
            bounds = (
                state.frame
                if plan_no < PLANS_BEFORE_CASCADING
                else _apply_cascades(graph.coded, state.frame)
            )
            if local_steps >= STEPS_PER_PLAN:
                bounds, converged = _run_local_steps(
                    graph.coded, state.frame, bounds, local_steps
                )
                if converged:
                    return graph.codes.decode(bounds, "asin")


def _run_local_steps(
    graph: Graph, baseline: DataFrame, initial: DataFrame, max_steps: int
) -> tuple[DataFrame, bool]:
    """Refine the ``initial`` bounds for up to ``max_steps`` steps. Return the bounds and whether they converged.

    Each step evaluates only active vertices, which may have lost support. Initially these are the neighbours
    of vertices below their ``old`` bound in ``baseline``, the result of the last step over all vertices.
    """
    self_loops = graph.vertices.selectExpr("asin", "asin", "NULL")
    edges = materialize(
        graph.edges.selectExpr("dst AS asin", "src", "weight").union(self_loops)
    )
    bounds = materialize(initial.select("asin", "core"))
    changed = (
        bounds.frame.join(baseline.select("asin", "old"), "asin")
        .where("core < old")
        .selectExpr("asin AS src")
    )
    incident_edges = lookup_join(
        edges.frame, materialize(changed).frame, "src", "left_semi", graph.hot_sources
    )
    active = materialize(incident_edges.select("asin").distinct())
    for _ in range(max_steps):
        stale_tables = bounds, active
        bounds, active = _local_step(
            edges.frame, graph.hot_sources, bounds.frame, active.frame
        )
        discard(*stale_tables)
        if not active.rows:
            break
    discard(edges, active)
    return bounds.frame, not active.rows


def _local_step(
    edges: DataFrame, hot_keys: HotKeys, bounds: DataFrame, active: DataFrame
) -> tuple[StoredTable, StoredTable]:
    """Tighten the bounds of the ``active`` vertices. Return the updated ``bounds`` and the next active set."""
    active_edges = materialize(
        lookup_join(edges, active, "asin", "left_semi", hot_keys)
    )
    messages = materialize(
        lookup_join(active_edges.frame, bounds.toDF("src", "core"), "src", hot=hot_keys)
    )
    changed = materialize(
        _aggregate_support(messages.frame)
        .where("core < old")
        .selectExpr("asin", "core AS new", "old")
    )
    affected = lookup_join(messages.frame, changed.frame, "asin", hot=hot_keys).where(
        "new < core AND core <= old"
    )
    next_active = materialize(
        changed.frame.select("asin").union(affected.select("src")).distinct()
    )
    new_bounds = materialize(
        bounds.join(changed.frame, "asin", "left").selectExpr(
            "asin", "least(core, new) AS core"
        )
    )
    discard(active_edges, messages, changed)
    return new_bounds, next_active


def _tighten_bounds(adjacency: CachedMatrix, bounds: DataFrame) -> DataFrame:
    """Return each vertex's new ``core`` bound, ``old`` bound and ``support`` (neighbours with a bound >= ``old``)."""
    return _aggregate_support(adjacency.carry(bounds))


def _aggregate_support(messages: DataFrame) -> DataFrame:
    grouped = messages.groupBy("asin", "core")
    counts = grouped.agg(
        F.count("weight").alias("neighbours"), expr("any(weight IS NULL) AS is_own")
    )
    cumulative_count = F.sum("neighbours").over(
        Window.partitionBy("asin").orderBy(desc("core"))
    )
    return (
        counts.withColumn("reaching", cumulative_count)
        .groupBy("asin")
        .agg(
            expr("max(least(core, reaching)) AS core"),
            expr("max(if(is_own, core, NULL)) AS old"),
            expr("max(if(is_own, reaching, NULL)) AS support"),
        )
    )


def _apply_cascades(graph: Graph, bounds: DataFrame) -> DataFrame:
    """Propagate bound decreases through connected vertices that share a bound and have no excess support.

    Such a vertex's bound decreases whenever that of an equal neighbour does, so the whole component is updated.
    """
    critical = bounds.where("support <= old").select("asin", "old")
    components = connected_components(
        materialize(graph.with_ends(critical).where("src_old = dst_old")).frame
    )
    labelled = materialize(bounds.join(components, "asin", "left")).frame
    deltas = (
        labelled.where("core < old").selectExpr("component", "1 AS fall").distinct()
    )
    updated = lookup_join(labelled, deltas, "component", "left").selectExpr(
        "asin", "least(core, old - fall) AS core"
    )
    return materialize(updated).frame

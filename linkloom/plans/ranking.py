"""PageRank jobs: the full pipeline, a one-shot variant and the individual stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from linkloom.functions.urls import SHOP_DOMAIN
from linkloom.operators import pagerank
from linkloom.operators.graph import Graph
from linkloom.operators.pagerank import DAMPING, MAX_STEPS, PageRankResult
from linkloom.operators.pages import LINK_LIMIT
from linkloom.operators.rows import sort_rows
from linkloom.plans.crawling import build_graph, scrape
from linkloom.session import run_concurrently
from linkloom.sources import schemas
from linkloom.sources.readers import input_fingerprint, read_edges, read_records
from linkloom.sources.scratch import materialize, create_literal_df
from linkloom.sources.steps import DurableStepStore
from linkloom.sources.writers import write_delimited, write_parquet, write_value


def rank_graph(
    spark: SparkSession,
    edges_path: str,
    output_path: str,
    nodes_path: str | None = None,
    damping: float = DAMPING,
    max_steps: int = MAX_STEPS,
    weighted: bool = False,
    pause_after: int | None = None,
    with_steps: bool = True,
) -> DataFrame | None:
    """Run PageRank on a stored graph until convergence and write ``ranks`` in descending order.

    The vertices, vertex count, initial vector, damped matrix and each step's vector are checkpointed
    under ``resume`` in an internal format. A run that was interrupted, or stopped by ``pause_after``,
    resumes from there as long as the edges and settings are unchanged.
    ``max_diffs`` lists the largest change in each step. ``with_steps`` also writes this run's
    vectors, keyed by product id, to ``steps/step=N``, which the single-stage jobs can read.

    If ``weighted``, each edge's third field is used as its weight. With ``nodes_path``, titles are
    joined to the ranks. Returns the ranks with ``steps_run``, or None if the run was paused.
    """
    edges_fingerprint = input_fingerprint(spark, edges_path)
    parameters = {
        "job": "pagerank",
        "edges": edges_fingerprint,
        "damping": damping,
        "weighted": weighted,
    }
    step_store = DurableStepStore(spark, f"{output_path}/resume", parameters)
    graph = Graph.of(read_edges(spark, edges_path, weighted), step_store)
    step_store(
        "num_vertices",
        lambda: create_literal_df(spark, [(graph.num_targets,)], schemas.VERTEX_COUNT),
    )
    step_limit = max_steps if pause_after is None else min(max_steps, pause_after)
    ranking = pagerank.run_pagerank(graph, damping, step_limit, steps=step_store)
    max_diffs = create_literal_df(
        spark, list(enumerate(ranking.max_diffs, 1)), schemas.MAX_DIFFS
    )
    write_delimited(max_diffs.coalesce(1), f"{output_path}/max_diffs")
    if with_steps:
        write_parquet(
            pagerank.rank_history(graph, ranking), f"{output_path}/steps", "step"
        )
    if not ranking.converged and ranking.steps_run < max_steps:
        return None
    titles = read_records(spark, nodes_path, schemas.TITLES) if nodes_path else None
    return _write_ranks(ranking.ranks, titles, output_path).withColumn(
        "steps_run", lit(ranking.steps_run)
    )


def rank_graph_once(
    spark: SparkSession,
    edges_path: str,
    nodes_path: str,
    output_path: str,
    damping: float = DAMPING,
    step_count: int = 3,
) -> DataFrame:
    """Write ``ranks`` after a fixed number of steps, without saving the steps or checking convergence."""
    graph = Graph.of(read_edges(spark, edges_path))
    ranks = pagerank.rank_in_fixed_steps(graph, damping, step_count)
    return _write_ranks(
        ranks, read_records(spark, nodes_path, schemas.TITLES), output_path
    )


def rank_feed(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    damping: float = DAMPING,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Build the graph from a crawl feed and write it along with its ``ranks`` in one run."""
    records, edges = build_graph(spark, feed_path, output_path)
    ranking = pagerank.run_pagerank(Graph.of(edges), damping, max_steps)
    return _write_ranks(
        ranking.ranks, records.select("asin", "title", "line_no"), output_path
    )


def rank_pages(
    spark: SparkSession,
    pages_path: str,
    output_path: str,
    domain: str = SHOP_DOMAIN,
    link_limit: int = LINK_LIMIT,
    damping: float = DAMPING,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Run the end-to-end pipeline on fetched pages, writing the ``feed``, graph and ``ranks``."""
    scrape(spark, pages_path, output_path, domain, link_limit)
    return rank_feed(
        spark, f"{output_path}/feed", output_path, damping, max_steps
    ).drop("line_no")


def refresh_ranks(
    spark: SparkSession,
    edges_path: str,
    vector_path: str,
    output_path: str,
    damping: float = DAMPING,
    max_steps: int = MAX_STEPS,
) -> PageRankResult:
    """Warm-start PageRank on an updated graph from earlier scores, and write ``vector`` for the next run."""
    graph = Graph.of(read_edges(spark, edges_path))
    initial_vector = pagerank.warm_start(
        graph, read_records(spark, vector_path, schemas.VECTOR)
    )
    ranking = pagerank.run_pagerank(graph, damping, max_steps, initial_vector)
    write_delimited(ranking.ranks, f"{output_path}/vector")
    return ranking


def prepare_ranking(
    spark: SparkSession, edges_path: str, output_path: str, damping: float = DAMPING
) -> DataFrame:
    """Ranking stage one: write the initial ``vector``, the damped ``matrix`` and ``num_vertices``."""
    graph = Graph.of(read_edges(spark, edges_path))
    matrix = pagerank.damped_matrix(graph, damping)
    run_concurrently(
        spark,
        lambda: write_delimited(matrix, f"{output_path}/matrix"),
        lambda: write_delimited(pagerank.uniform_start(graph), f"{output_path}/vector"),
        lambda: write_value(spark, graph.num_targets, f"{output_path}/num_vertices"),
    )
    return matrix.withColumn("num_vertices", lit(graph.num_targets).cast("bigint"))


def step_ranking(
    spark: SparkSession,
    matrix_path: str,
    vector_path: str,
    output_path: str,
    num_vertices: int,
    damping: float = DAMPING,
) -> DataFrame:
    """Ranking stage two: write the next ``vector`` and its largest change, ``max_diff``."""
    matrix = read_records(spark, matrix_path, schemas.MATRIX)
    vector = read_records(spark, vector_path, schemas.VECTOR)
    step = materialize(
        pagerank.single_step(matrix, vector, num_vertices, damping),
        max_diff=F.max("change"),
    )
    next_vector = step.frame.drop("change")
    max_diff = step.metrics["max_diff"]
    run_concurrently(
        spark,
        lambda: write_delimited(next_vector, f"{output_path}/vector"),
        lambda: write_value(spark, max_diff, f"{output_path}/max_diff"),
    )
    return next_vector.withColumn("max_diff", lit(max_diff).cast("double"))


def finish_ranking(
    spark: SparkSession, vector_path: str, nodes_path: str, output_path: str
) -> DataFrame:
    """Ranking stage three: normalize a stored vector, join the titles and write ``ranks``."""
    ranks = pagerank.normalize_ranks(read_records(spark, vector_path, schemas.VECTOR))
    return _write_ranks(
        ranks, read_records(spark, nodes_path, schemas.TITLES), output_path
    )


def _write_ranks(
    ranks: DataFrame, titles: DataFrame | None, output_path: str
) -> DataFrame:
    fields = ["asin", "pagerank"]
    if titles is not None:
        ranks = materialize(pagerank.join_nodes(ranks, titles)).frame
        fields.append("title")
    write_delimited(
        sort_rows(ranks, [desc("pagerank"), "asin"]), f"{output_path}/ranks", fields
    )
    return ranks

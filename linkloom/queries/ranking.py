"""Queries that rank products using the link graph."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from linkloom.operators import crawl, graph_reports, pagerank, recrawl, walks
from linkloom.operators.graph import Graph, distinct_links, weighted_edges
from linkloom.plans import crawling, ranking
from linkloom.session import run_concurrently
from linkloom.sources import schemas
from linkloom.sources.readers import load_table, read_delimited, table_path
from linkloom.sources.scratch import materialize, scratch_path


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full PageRank job to convergence (at most seven iterations) and return ranks with titles."""
    edges_path = table_path(data_dir, "graph_edges")
    nodes_path = table_path(data_dir, "graph_nodes")
    return ranking.rank_graph(
        spark, edges_path, scratch_path(spark, "ranking"), nodes_path
    ).drop("steps_run")


def pagerank_three_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exactly three PageRank iterations and return ranks with titles."""
    edges_path = table_path(data_dir, "graph_edges")
    nodes_path = table_path(data_dir, "graph_nodes")
    return ranking.rank_graph_once(
        spark, edges_path, nodes_path, scratch_path(spark, "ranking")
    )


def pagerank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pause PageRank after two iterations, resume it in a second run if unfinished, and return the ranks."""
    edges_path = table_path(data_dir, "graph_edges")
    run_ranking = partial(
        ranking.rank_graph, spark, edges_path, scratch_path(spark, "ranking")
    )
    ranks = run_ranking(pause_after=2)
    return run_ranking() if ranks is None else ranks


def pagerank_stored_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank and read back each stored iteration with its maximum delta and normalized ranks."""
    output_dir = scratch_path(spark, "ranking")
    ranking.rank_graph(spark, table_path(data_dir, "graph_edges"), output_dir)
    vectors = spark.read.schema(f"{schemas.VECTOR}, step int").parquet(
        f"{output_dir}/steps"
    )
    totals = vectors.groupBy("step").agg(F.sum("val").alias("total"))
    step_metrics = totals.join(
        read_delimited(spark, f"{output_dir}/max_diffs", schemas.MAX_DIFFS), "step"
    )
    vectors_with_metrics = vectors.join(broadcast(step_metrics), "step")
    return vectors_with_metrics.selectExpr(
        "step", "asin", "val", "max_diff", "val / total AS pagerank"
    )


def feed_to_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and rank the crawl feed's graph, returning one row per feed line whose product has a rank."""
    ranks = ranking.rank_feed(
        spark, table_path(data_dir, "crawl_feed"), scratch_path(spark, "ranking")
    )
    return ranks.select("line_no", "asin", "pagerank", "title")


def pages_to_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: scrape the fetched pages into a feed, build its graph, and rank it."""
    return ranking.rank_pages(
        spark, table_path(data_dir, "fetched_pages"), scratch_path(spark, "ranking")
    )


def pagerank_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the damped transition matrix and the vertex count (ranking stage one)."""
    return ranking.prepare_ranking(
        spark, table_path(data_dir, "graph_edges"), scratch_path(spark, "ranking")
    )


def pagerank_iterate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the stored scores by one iteration and report the maximum delta (ranking stage two)."""
    graph = _load_graph(spark, data_dir)
    matrix = materialize(pagerank.damped_matrix(graph))
    scores_path = table_path(data_dir, "score_vector")
    return ranking.step_ranking(
        spark,
        matrix.path,
        scores_path,
        scratch_path(spark, "ranking"),
        graph.num_targets,
    )


def pagerank_postprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the stored scores and join them with product titles (ranking stage three)."""
    scores_path = table_path(data_dir, "score_vector")
    nodes_path = table_path(data_dir, "graph_nodes")
    return ranking.finish_ranking(
        spark, scores_path, nodes_path, scratch_path(spark, "ranking")
    )


def pagerank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start PageRank from the stored scores and return the ranks with the iteration count."""
    edges_path = table_path(data_dir, "graph_edges")
    scores_path = table_path(data_dir, "score_vector")
    result = ranking.refresh_ranks(
        spark, edges_path, scores_path, scratch_path(spark, "ranking")
    )
    return result.ranks.withColumn("steps_run", lit(result.steps_run))


def weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank with transition probabilities proportional to edge weights."""
    return pagerank.run_pagerank(
        Graph.of(weighted_edges(load_table(spark, data_dir, "weight_matrix")))
    ).ranks


def pagerank_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace convergence over seven iterations for low, standard and high damping factors."""
    return pagerank.convergence_trace(_load_graph(spark, data_dir), (0.5, 0.85, 0.95))


def pagerank_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stationary PageRank of every vertex, with a total error of at most 0.001."""
    return walks.stationary_ranks(_load_graph(spark, data_dir))


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten iterations of personalized PageRank from the crawl's seed products."""
    seed_ids = crawl.start_ids(load_table(spark, data_dir, "start_urls"))
    return walks.personalized_ranks(_load_graph(spark, data_dir), seed_ids)


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores for each product."""
    links = materialize(
        distinct_links(load_table(spark, data_dir, "graph_edges"))
    ).frame
    return walks.hubs_and_authorities(Graph.of(links))


def rank_changes_between_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's rank before and after merging the new crawl into the stored edges."""
    stored_edges = load_table(spark, data_dir, "graph_edges")
    records = load_table(spark, data_dir, "scraped_products")

    def compute_ranks(edges: DataFrame) -> DataFrame:
        return pagerank.run_pagerank(
            Graph.of(edges.where("src != '' AND dst != ''"))
        ).ranks

    old_ranks, new_ranks = run_concurrently(
        spark,
        lambda: compute_ranks(stored_edges),
        lambda: compute_ranks(
            materialize(recrawl.merge_edges(stored_edges, records)).frame
        ),
    )
    return pagerank.compare_ranks(old_ranks, new_ranks)


def top_ranked_per_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each maker's five highest-ranked products and total rank."""
    ranks = pagerank.run_pagerank(_load_graph(spark, data_dir)).ranks
    return graph_reports.top_ranked_per_maker(
        ranks, load_table(spark, data_dir, "graph_nodes")
    )


def rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three in-neighbors that contribute the most to each product's rank."""
    graph = _load_graph(spark, data_dir)
    return graph_reports.rank_contributors(graph, pagerank.run_pagerank(graph).ranks)


def ranked_crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl frontier with current PageRank scores so the next crawl can prioritize important pages."""
    records_path = table_path(data_dir, "scraped_products")
    return crawling.list_frontier(
        spark, records_path, scratch_path(spark, "frontier"), by_rank=True
    )


def _load_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.of(load_table(spark, data_dir, "graph_edges"))

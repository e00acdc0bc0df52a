"""Markov clustering (MCL) queries and cluster reports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkloom.operators import cluster_reports, pagerank
from linkloom.operators.clusters import Clusters, nest_members, parse_cluster_lines
from linkloom.operators.flow import Flow, flow_step
from linkloom.operators.graph import Graph, symmetrize, weighted_edges
from linkloom.operators.markov import MarkovClustering, MarkovOptions
from linkloom.plans import clustering
from linkloom.session import run_concurrently
from linkloom.sources import folders, schemas
from linkloom.sources.readers import (
    load_table,
    read_delimited,
    export_table_as_text,
    table_path,
)
from linkloom.sources.scratch import materialize, scratch_path, create_literal_df
from linkloom.sources.steps import scratch_steps


def markov_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full MCL job and return the members of each final cluster with their titles."""
    edges_path = table_path(data_dir, "graph_edges")
    nodes_path = table_path(data_dir, "graph_nodes")
    output_path = scratch_path(spark, "clustering")
    return clustering.cluster_graph(spark, edges_path, output_path, nodes_path).drop(
        "steps_run"
    )


def markov_clusters_ten_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exactly ten MCL iterations and return members with their titles, with no minimum cluster size."""
    edges_path = table_path(data_dir, "graph_edges")
    nodes_path = table_path(data_dir, "graph_nodes")
    return clustering.cluster_graph_once(
        spark, edges_path, nodes_path, scratch_path(spark, "clustering")
    )


def markov_clusters_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pause MCL after two iterations, resume it in a second run and return the cluster members."""
    edges_path = table_path(data_dir, "graph_edges")
    run_clustering = partial(
        clustering.cluster_graph, spark, edges_path, scratch_path(spark, "clustering")
    )
    members = run_clustering(pause_after=2)
    return (run_clustering() if members is None else members).select(
        "attractor", "asin", "size", "steps_run"
    )


def feed_to_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a graph from the crawl feed, cluster it and return one row per cluster member."""
    return clustering.cluster_feed(
        spark, table_path(data_dir, "crawl_feed"), scratch_path(spark, "clustering")
    )


def mcl_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transition matrix with self-loops (MCL stage 1)."""
    edges_path = table_path(data_dir, "graph_edges")
    nodes_path = table_path(data_dir, "graph_nodes")
    matrix, _ = clustering.prepare_clustering(
        spark, edges_path, scratch_path(spark, "clustering"), nodes_path=nodes_path
    )
    return matrix


def mcl_iterate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one iteration to the stored flow matrix (MCL stage 2)."""
    flow_path = table_path(data_dir, "flow_matrix")
    matrix, _ = clustering.step_clustering(
        spark, flow_path, scratch_path(spark, "clustering")
    )
    return matrix


def mcl_postprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract clusters from the stored flow matrix, each with an array of members and titles (MCL stage 3)."""
    flow_path = table_path(data_dir, "flow_matrix")
    nodes_path = table_path(data_dir, "graph_nodes")
    return nest_members(
        clustering.finish_clustering(
            spark, flow_path, nodes_path, scratch_path(spark, "clustering")
        ).members()
    )


def mcl_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run MCL stage 3 and read back its cluster count and size statistics, computed after joining titles."""
    flow_path = table_path(data_dir, "flow_matrix")
    nodes_path = table_path(data_dir, "graph_nodes")
    output_path = scratch_path(spark, "clustering")
    clustering.finish_clustering(
        spark, flow_path, nodes_path, output_path, with_lines=False
    )
    stats = read_delimited(spark, f"{output_path}/stats", schemas.CLUSTER_STATS)
    return stats.select(
        "clusters", "mean_size", "min_size", "q25", "q50", "q75", "max_size"
    )


def mcl_stored_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run MCL and postprocess every stored iteration to get the clusters that stopping there would produce."""
    nodes_path = table_path(data_dir, "graph_nodes")
    output_path = scratch_path(spark, "clustering")
    clustering.cluster_graph(
        spark,
        table_path(data_dir, "graph_edges"),
        output_path,
        nodes_path,
        with_lines=False,
    )

    def postprocess_step(step: int) -> DataFrame:
        paths = (
            f"{output_path}/steps/step={step}",
            nodes_path,
            scratch_path(spark, "clustering"),
        )
        cluster_sizes = clustering.finish_clustering(
            spark, *paths, with_lines=False
        ).heads
        return cluster_sizes.select(
            lit(step).alias("step"), "attractor", "member_count", "size"
        )

    steps = folders.list_completed_partitions(
        spark, f"{output_path}/steps", "step", marker="part-*"
    )
    empty_df = create_literal_df(
        spark, [], "step int, attractor string, member_count bigint, size bigint"
    )
    # Process iterations sequentially so that each one's intermediate tables are released before the next starts.
    return reduce(
        DataFrame.union,
        (
            scratch_steps("heads", partial(postprocess_step, step)).frame
            for step in steps
        ),
        empty_df,
    )


def flow_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored flow matrix's clusters in one row: count, mean and max size, and products covered."""
    return _load_flow_clusters(spark, data_dir).summary()


def regularized_mcl_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one regularized MCL iteration to the stored flow matrix, using the graph's initial matrix."""
    graph = _load_graph(spark, data_dir)
    flow, initial_flow = run_concurrently(
        spark,
        lambda: Flow.of(load_table(spark, data_dir, "flow_matrix")),
        lambda: Flow.of(graph.self_link_matrix(), graph.max_out_degree + 1),
    )
    return flow_step(flow, initial_flow).matrix


def regularized_markov_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster members from regularized MCL, which multiplies by the initial matrix in every iteration."""
    return _compute_cluster_members(
        MarkovClustering(_load_graph(spark, data_dir)), MarkovOptions(regularized=True)
    )


def weighted_markov_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run MCL with edge weights and return the cluster members."""
    edges = weighted_edges(load_table(spark, data_dir, "weight_matrix")).where(
        "src != dst"
    )
    return _compute_cluster_members(
        MarkovClustering(Graph.of(edges), weighted=True), MarkovOptions()
    )


def undirected_markov_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster members of the symmetrized graph; the initial MCL matrix assumes undirected edges."""
    edges = materialize(symmetrize(load_table(spark, data_dir, "graph_edges"))).frame
    return _compute_cluster_members(MarkovClustering(Graph.of(edges)), MarkovOptions())


def mcl_convergence_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nonzero entry counts and residuals for seven iterations, to assess convergence."""
    return MarkovClustering(_load_graph(spark, data_dir)).convergence_metrics(
        MarkovOptions(stop_when_settled=False)
    )


def mcl_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster counts and sizes for a grid of two inflation values and two pruning thresholds."""
    return MarkovClustering(_load_graph(spark, data_dir)).parameter_sweep(
        (1.5, 2.0), (0.01, 0.02)
    )


def load_stored_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored cluster line into a typed row with an array of members."""
    return parse_cluster_lines(load_table(spark, data_dir, "cluster_lines"))


def stored_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stored clusters and their size quantiles."""
    lines_path = export_table_as_text(spark, data_dir, "cluster_lines")
    return clustering.describe_clusters(
        spark, lines_path, scratch_path(spark, "clustering")
    )


def cluster_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked product and total PageRank of each cluster in the stored flow matrix."""
    ranks = pagerank.run_pagerank(_load_graph(spark, data_dir)).ranks
    return cluster_reports.leaders(_load_flow_clusters(spark, data_dir), ranks)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price, mean rating and most frequent maker of each cluster in the stored flow matrix."""
    nodes = load_table(spark, data_dir, "graph_nodes")
    return cluster_reports.profiles(_load_flow_clusters(spark, data_dir), nodes)


def cluster_link_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge density and outgoing edge count of each cluster in the stored flow matrix."""
    edges = load_table(spark, data_dir, "graph_edges")
    return cluster_reports.link_quality(_load_flow_clusters(spark, data_dir), edges)


def cluster_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlapping cluster pairs in the stored flow matrix, a sign that MCL has not converged."""
    return cluster_reports.overlaps(_load_flow_clusters(spark, data_dir))


def closest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three merge candidates by Jaccard similarity for each cluster in the stored flow matrix."""
    return cluster_reports.most_similar_clusters(_load_flow_clusters(spark, data_dir))


def cluster_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products by their highest-flow attractor and aggregate edges by source and destination group."""
    flow_path = table_path(data_dir, "flow_matrix")
    edges_path = table_path(data_dir, "graph_edges")
    return clustering.group_products(
        spark, flow_path, edges_path, scratch_path(spark, "groups")
    )


def group_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's contribution to modularity, for comparing clusterings of the same graph."""
    return cluster_reports.modularity(cluster_link_graph(spark, data_dir))


def clusters_of_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build second-level clusters by running MCL on the group graph, weighted by inter-group edge counts."""
    group_edges = cluster_link_graph(spark, data_dir).where("src_group != dst_group")
    graph = Graph.of(
        group_edges.selectExpr(
            "src_group AS src", "dst_group AS dst", "double(links) AS weight"
        )
    )
    return _compute_cluster_members(
        MarkovClustering(graph, weighted=True), MarkovOptions()
    ).withColumnRenamed("asin", "member_group")


def cluster_matching_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cluster in the stored flow matrix to the most similar stored cluster from a previous run."""
    previous_clusters = load_stored_clusters(spark, data_dir)
    return cluster_reports.match_to_stored(
        _load_flow_clusters(spark, data_dir), previous_clusters
    )


def _load_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.of(load_table(spark, data_dir, "graph_edges"))


def _compute_cluster_members(
    mcl: MarkovClustering, options: MarkovOptions
) -> DataFrame:
    return mcl.clusters(mcl.run(options)).members()


def _load_flow_clusters(spark: SparkSession, data_dir: str) -> Clusters:
    return Clusters.of(load_table(spark, data_dir, "flow_matrix"))

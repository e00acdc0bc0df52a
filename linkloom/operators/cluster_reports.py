"""Reports that describe clusters, measure their quality and compare them with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from linkloom.functions.hashing import set_fingerprint
from linkloom.functions.numeric import jaccard, round_significant
from linkloom.operators.clusters import Clusters
from linkloom.operators.graph import distinct_links
from linkloom.operators.partners import most_similar_sets, partner_counts
from linkloom.operators.rows import top_n_per_group
from linkloom.operators.skew import fanout_join, hot_keys_from_counts, lookup_join
from linkloom.sources.scratch import materialize


def leaders(clusters: Clusters, ranks: DataFrame) -> DataFrame:
    """Return the top-ranked member and total PageRank of each cluster that has a ranked member."""
    top_member = F.min(
        struct((-round_significant(col("pagerank"))).alias("order"), "asin", "pagerank")
    )
    return (
        lookup_join(clusters.members(), ranks, "asin", hot=clusters.hot_members())
        .groupBy("attractor")
        .agg(top_member.alias("best"), F.sum("pagerank").alias("rank_sum"))
        .selectExpr(
            "attractor",
            "best.asin AS leader",
            "best.pagerank AS leader_rank",
            "rank_sum",
        )
    )


def profiles(clusters: Clusters, nodes: DataFrame) -> DataFrame:
    """Return each cluster's node row count, mean price, mean rating weighted by raters, and most frequent maker."""
    rating_weight = expr("if(rating IS NOT NULL AND raters > 0, raters, NULL)")
    measures = {
        "node_rows": F.count("*"),
        "price_sum": F.sum("price"),
        "prices": F.count("price"),
        "star_sum": F.sum(col("rating") * rating_weight),
        "votes": F.sum(rating_weight),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    product_stats = nodes.groupBy("asin", "maker").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    maker_stats = (
        fanout_join(clusters.members(), product_stats, "asin")
        .groupBy("attractor", "maker")
        .agg(*sums)
    )
    top_maker = expr(
        "min(struct(-node_rows, maker)) FILTER (WHERE maker IS NOT NULL) AS leading"
    )
    return clusters.heads.join(
        maker_stats.groupBy("attractor").agg(top_maker, *sums), "attractor", "left"
    ).selectExpr(
        "attractor",
        "size",
        "coalesce(node_rows, 0) AS node_rows",
        "try_divide(price_sum, prices) AS mean_price",
        "try_divide(star_sum, votes) AS mean_rating",
        "leading.maker AS top_maker",
    )


def link_quality(clusters: Clusters, edges: DataFrame) -> DataFrame:
    """Count the distinct internal, outgoing and incoming links of each cluster.

    Only internal links are joined individually, starting from the endpoint that is in fewer clusters.
    The other two counts are derived from the members' degrees.
    """
    members = materialize(clusters.members().drop("size")).frame
    links = materialize(distinct_links(edges)).frame
    endpoints = links.selectExpr(
        "stack(2, src, 1, 0, 0, dst, 0, 1, 0) AS (asin, sent, received, memberships)"
    )
    vertices = materialize(
        endpoints.union(members.selectExpr("asin", "0", "0", "1"))
        .groupBy("asin")
        .agg(
            *(F.sum(name).alias(name) for name in ("sent", "received", "memberships"))
        ),
        sent=F.max("sent"),
        received=F.max("received"),
    )
    for endpoint, degree_col in (("src", "sent"), ("dst", "received")):
        counts = vertices.frame.where("memberships > 0").selectExpr(
            f"asin AS {endpoint}", f"memberships AS {endpoint}_in"
        )
        hot_keys = hot_keys_from_counts(
            vertices.frame, "asin", degree_col, vertices.metrics[degree_col]
        )
        links = lookup_join(links, counts, endpoint, hot=hot_keys)
    oriented = links.selectExpr(
        "if(src_in <= dst_in, src, dst) AS asin",
        "if(src_in <= dst_in, dst, src) AS other",
    )
    candidates = fanout_join(members, materialize(oriented).frame, "asin")
    link_counts = candidates.groupBy("attractor", col("other").alias("asin")).agg(
        F.count("*").alias("inner_links")
    )
    totals = (
        lookup_join(members, vertices.frame, "asin")
        .join(link_counts, ["attractor", "asin"], "left")
        .groupBy("attractor")
        .agg(
            F.count("*").alias("size"),
            expr("coalesce(sum(inner_links), 0) AS inner_links"),
            F.sum("sent").alias("sent"),
            F.sum("received").alias("received"),
        )
    )
    return totals.selectExpr(
        "attractor",
        "size",
        "inner_links",
        "sent - inner_links AS out_links",
        "received - inner_links AS in_links",
        "try_divide(inner_links, size * (size - 1D)) AS density",
        "try_divide(sent - inner_links, sent) AS leak",
    )


def overlaps(clusters: Clusters) -> DataFrame:
    """Return each pair of overlapping clusters with its shared member count and Jaccard similarity.

    Products with identical cluster memberships are joined once and counted together. If a product
    belongs to many clusters, the output itself is very large; that of ``most_similar_clusters`` stays small.
    """
    members = materialize(clusters.members()).frame
    representatives = (
        members.groupBy("asin")
        .agg(set_fingerprint(col("attractor")).alias("clusters"))
        .where("clusters.size > 1")
        .groupBy("clusters")
        .agg(F.min("asin").alias("asin"), F.count("*").alias("products"))
    )
    shared_members = materialize(
        lookup_join(members, representatives.drop("clusters"), "asin")
    ).frame
    left = shared_members.selectExpr(
        "asin", "attractor AS attractor_a", "size AS size_a", "products"
    )
    right = shared_members.selectExpr(
        "asin", "attractor AS attractor_b", "size AS size_b"
    )
    return (
        fanout_join(left, right, "asin")
        .where("attractor_a < attractor_b")
        .groupBy("attractor_a", "attractor_b", "size_a", "size_b")
        .agg(F.sum("products").alias("shared"))
        .withColumn("similarity", jaccard("shared", "size_a", "size_b"))
        .withColumn("nested", expr("shared = least(size_a, size_b)"))
        .drop("size_a", "size_b")
    )


def most_similar_clusters(clusters: Clusters, count: int = 3) -> DataFrame:
    """Return the ``count`` most similar overlapping clusters for each cluster."""
    members = materialize(clusters.members()).frame
    matches = most_similar_sets(
        members.selectExpr("attractor AS owner", "asin AS via", "size"), count
    )
    return matches.withColumnRenamed("owner", "attractor")


def modularity(group_links: DataFrame) -> DataFrame:
    """Return each group's observed minus expected fraction of internal links. The sum is the overall modularity."""
    stacked = group_links.selectExpr(
        """stack(2, src_group, links, 0L, if(src_group = dst_group, links, 0),
                    dst_group, 0L, links, 0L) AS (attractor, sent, received, inner_links)"""
    )
    sums = stacked.groupBy("attractor").agg(
        *(F.sum(name).alias(name) for name in ("inner_links", "sent", "received"))
    )
    with_total = sums.withColumn("links", group_links.agg(F.sum("links")).scalar())
    return with_total.selectExpr(
        *sums.columns,
        "inner_links / links - sent / links * received / links AS modularity",
    )


def match_to_stored(clusters: Clusters, stored: DataFrame) -> DataFrame:
    """Match each cluster to the most similar ``stored`` cluster, breaking ties by lowest line number."""
    ids = stored.selectExpr(
        "line_no", "array_distinct(array_compact(members.asin)) AS ids"
    )
    previous = materialize(
        ids.selectExpr(
            "explode(ids) AS via", "line_no AS partner", "size(ids) AS tiebreak"
        )
    ).frame
    current = materialize(
        clusters.members().selectExpr("attractor AS owner", "asin AS via", "size")
    ).frame
    scored = partner_counts(current, previous, keep=1).withColumn(
        "similarity", jaccard("shared", "size", "tiebreak")
    )
    top_scored = top_n_per_group(scored, ["owner"], [desc("similarity"), "partner"], 1)
    matches = top_scored.selectExpr(
        "owner AS attractor", "partner AS old_line_no", "shared", "similarity"
    )
    return (
        clusters.heads.drop("size")
        .join(matches, "attractor", "left")
        .fillna(0, ["shared", "similarity"])
    )

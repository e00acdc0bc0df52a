"""Sketch-based estimates and deterministic sampling for sizing a run in advance."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from linkloom.operators.graph import ENDPOINT_COLUMNS, Graph, complete_edges
from linkloom.operators.rows import add_row_numbers, repeat_rows
from linkloom.operators.skew import lookup_join
from linkloom.session import partitions_for
from linkloom.sources.scratch import discard, materialize

DEGREE_PERCENTAGES = (0, 25, 50, 75, 99, 100)
DEGREE_ACCURACY = 10_000
# Base-2 logarithms of sketch sizes, for standard errors of about 0.8% and 3.3%.
COVERAGE_PRECISION = 14
REACH_PRECISION = 10
MAX_DEFAULT_SAMPLE = 100_000


def degree_quantiles(
    edges: DataFrame, percentages: Sequence[int] = DEGREE_PERCENTAGES
) -> DataFrame:
    """Estimate in- and out-degree percentiles without interpolation; the min and max are exact."""
    endpoints = complete_edges(edges).selectExpr(
        "stack(2, src, 0, dst, 1) AS (asin, is_target)"
    )
    degrees = endpoints.groupBy("asin").agg(
        expr("sum(is_target) AS `in`"), expr("sum(1 - is_target) AS `out`")
    )
    estimates = percentile_approx(
        "degree", [pct / 100 for pct in percentages], DEGREE_ACCURACY
    )
    exact_bounds = {0: F.min("degree"), 100: F.max("degree")}
    quantiles = [
        struct(
            lit(pct).alias("pct"), exact_bounds.get(pct, estimates[i]).alias("degree")
        )
        for i, pct in enumerate(percentages)
    ]
    by_direction = degrees.unpivot([], ["in", "out"], "direction", "degree").groupBy(
        "direction"
    )
    return by_direction.agg(array(*quantiles).alias("points")).select(
        "direction", inline("points")
    )


def crawl_coverage(records: DataFrame) -> DataFrame:
    """Count distinct records per UTC day and estimate the cumulative distinct scraped and known ids."""
    dated = records.withColumn(
        "day", expr("date_from_unix_date(int(floor(unix_seconds(scraped_at) / 86400)))")
    )
    daily_counts = dated.groupBy("day").agg(count_distinct("item_seq").alias("records"))
    ids = dated.selectExpr(
        "day",
        "posexplode(concat(array(asin), coalesce(product_links, array()))) AS (place, id)",
    )
    sketches = ids.groupBy("day").agg(
        hll_sketch_agg(
            expr("if(id != '' AND place = 0, id, NULL)"), COVERAGE_PRECISION
        ).alias("scraped"),
        hll_sketch_agg(expr("if(id != '', id, NULL)"), COVERAGE_PRECISION).alias(
            "known"
        ),
    )
    # An unpartitioned window is safe: it sees one row of two sketches per day, regardless of crawl size.
    cumulative_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_counts = [
        hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
            f"{name}_so_far"
        )
        for name in ("scraped", "known")
    ]
    return daily_counts.join(sketches, "day").select(
        "day", "records", *cumulative_counts
    )


def approx_ancestor_counts(
    graph: Graph, hops: int = 3, precision: int = REACH_PRECISION
) -> DataFrame:
    """Estimate how many vertices can reach each vertex within ``hops`` edges, including itself.

    Each vertex propagates a HyperLogLog sketch of its ancestors along its out-edges (Boldi, Rosa
    and Vigna), so the cost scales with the number of edges rather than the number of paths.
    """
    if hops < 1:
        raise ValueError("hops must be at least 1")
    num_partitions = partitions_for(
        graph.edges.sparkSession, graph.num_edges * 2**precision / 64
    )
    edges = graph.edges.select(ENDPOINT_COLUMNS).union(
        graph.vertices.select("asin", "asin")
    )
    sketches = edges.groupBy("dst").agg(
        hll_sketch_agg(xxhash64("src"), precision).alias("sketch")
    )
    stale_tables = []
    for _ in range(hops - 1):
        stored = materialize(sketches.withColumnRenamed("dst", "src"))
        discard(*stale_tables)
        stale_tables = [stored]
        messages = lookup_join(
            edges, stored.frame, "src", hot=graph.hot_sources, tasks=num_partitions
        )
        sketches = messages.groupBy("dst").agg(hll_union_agg("sketch").alias("sketch"))
    return sketches.select(
        col("dst").alias("asin"), hll_sketch_estimate("sketch").alias("reach")
    )


def sample_edges(edges: DataFrame, size: int | None = None, seed: int = 0) -> DataFrame:
    """Uniformly sample exactly ``size`` edges with non-null endpoints, or all of them if there are fewer.

    ``size`` defaults to 10% of the edges, capped at 100,000. Each occurrence of an edge gets a sort
    key hashed from its endpoints, its duplicate index and the seed. The smallest keys are
    selected, so the sample does not depend on row order or partitioning.
    """
    edge_counts = materialize(
        complete_edges(edges).groupBy(ENDPOINT_COLUMNS).count(), edges=F.sum("count")
    )
    total = edge_counts.metrics["edges"] or 0
    size = (
        min(-(-total // 10), MAX_DEFAULT_SAMPLE) if size is None else min(size, total)
    )
    if size < 0:
        raise ValueError("size must not be negative")
    sort_key = shiftrightunsigned(
        xxhash64(lit(seed), *ENDPOINT_COLUMNS, "copy"), 11
    ) / float(2**53)
    keyed_edges = repeat_rows(edge_counts.frame, col("count"), "copy", total).select(
        *ENDPOINT_COLUMNS, sort_key.alias("lot")
    )
    # Filter by a cutoff to avoid sorting every edge. Double the cutoff if too few candidates remain.
    cutoff = (size + 6 * math.sqrt(size) + 20) / max(total, 1)
    while (
        candidates := materialize(keyed_edges.where(col("lot") < cutoff))
    ).rows < size:
        cutoff *= 2
    return (
        add_row_numbers(candidates.frame, ["lot", *ENDPOINT_COLUMNS], "place")
        .where(col("place") <= size)
        .select(ENDPOINT_COLUMNS)
    )

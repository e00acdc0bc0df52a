"""Test approximate queries against exact results, and check edge sampling properties."""

import math
from collections import Counter, defaultdict

import pytest

from linkloom.operators.estimates import sample_edges
from linkloom.queries import crawling, graphs
from linkloom.queries.graphs_sql import SELECT_EDGES, VERTEX_DEGREES
from linkloom.sources import schemas
from linkloom.sources.scratch import create_literal_df
from tests.comparison import assert_is_quantile, to_sorted_rows, run_sql
from tests.samples import generate_hub_graph


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_degree_quantiles(spark, data_dir):
    degrees = run_sql(VERTEX_DEGREES, data_dir).to_pydict()
    rows = to_sorted_rows(graphs.approx_degree_quantiles(spark, data_dir))
    assert len(rows) == 12
    for direction, pct, degree in rows:
        assert_is_quantile(
            degree,
            degrees[f"{direction}_degree"],
            pct / 100,
            error=0 if pct in (0, 100) else 0.001,
        )


def test_crawl_coverage_uses_utc_days(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    records = to_sorted_rows(
        run_sql(
            "SELECT scraped_at, item_seq, asin, product_links FROM scraped_products",
            data_dir,
        )
    )
    rows = to_sorted_rows(crawling.approx_crawl_coverage(session, data_dir))
    assert {row[0] for row in rows} == {record[0].date() for record in records}
    for day, count, scraped_estimate, known_estimate in rows:
        records_to_date = [record for record in records if record[0].date() <= day]
        scraped_ids = {asin for _, _, asin, _ in records_to_date if asin}
        known_ids = scraped_ids | {
            link for *_, links in records_to_date for link in links or () if link
        }
        assert count == len(
            {seq for scraped_at, seq, *_ in records_to_date if scraped_at.date() == day}
        )
        assert (scraped_estimate, known_estimate) == pytest.approx(
            (len(scraped_ids), len(known_ids)), rel=0.05, abs=2
        )


def test_three_hop_reach(spark, data_dir):
    edges = {
        (src, dst)
        for src, dst in to_sorted_rows(run_sql(SELECT_EDGES, data_dir))
        if src != dst
    }
    ancestors = {vertex: {vertex} for edge in edges for vertex in edge}
    for _ in range(3):
        propagated = defaultdict(set)
        for src, dst in edges:
            propagated[dst] |= ancestors[src]
        ancestors = {asin: ids | propagated[asin] for asin, ids in ancestors.items()}

    estimates = dict(to_sorted_rows(graphs.approx_three_hop_reach(spark, data_dir)))
    assert estimates.keys() == ancestors.keys()
    errors = [
        (abs(estimates[asin] - len(ids)), len(ids)) for asin, ids in ancestors.items()
    ]
    assert all(error <= max(0.5 * exact, 5) for error, exact in errors)
    assert sum(error <= max(0.1 * exact, 2) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_default_sample_is_ten_percent_of_edges(spark, data_dir):
    edges = to_sorted_rows(run_sql(SELECT_EDGES, data_dir))
    sample = to_sorted_rows(graphs.sample_edges(spark, data_dir))
    assert len(sample) == math.ceil(len(edges) / 10)
    assert Counter(sample) <= Counter(edges)


def test_sample_depends_on_seed_not_row_order_or_partitioning(spark):
    edges = generate_hub_graph(3)
    edges_df, reversed_df = (
        create_literal_df(spark, rows, schemas.EDGES) for rows in (edges, edges[::-1])
    )
    sample = to_sorted_rows(sample_edges(edges_df, 40, seed=1))
    assert sample == to_sorted_rows(
        sample_edges(reversed_df.repartition(5), 40, seed=1)
    )
    assert sample != to_sorted_rows(sample_edges(edges_df, 40, seed=2))
    assert to_sorted_rows(sample_edges(edges_df, 10**6)) == to_sorted_rows(edges)


def test_duplicate_edges_are_sampled_independently(spark):
    edges_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 'copied', string(id)) AS src", "'target' AS dst"
    )
    assert sample_edges(edges_df).where("src = 'copied'").count() == pytest.approx(
        3000, abs=5 * math.sqrt(3000)
    )

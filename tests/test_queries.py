"""Test catalog queries against their reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linkloom.queries import (
    clustering_sql,
    crawling_sql,
    graphs_sql,
    matrices_sql,
    ranking_sql,
    streams_sql,
)
from linkloom.queries.catalog import QUERIES
from tests.comparison import assert_matches_sql

SQL_STATEMENTS = {
    name: sql
    for module in (
        clustering_sql,
        crawling_sql,
        graphs_sql,
        matrices_sql,
        ranking_sql,
        streams_sql,
    )
    for name, sql in vars(module).items()
}
SQL_BY_QUERY = {
    query: SQL_STATEMENTS.get(name.upper()) for name, query in QUERIES.items()
}
SESSION_FIXTURE_BY_DATASET = {
    "small_tables": "spark",
    "awkward_tables": "strained",
    "empty_tables": "spark",
}


def check(query, session, data_dir):
    result_df = query(session, data_dir)
    if SQL_BY_QUERY[query]:
        assert_matches_sql(result_df, SQL_BY_QUERY[query], data_dir)
    else:
        # Queries without reference SQL have dedicated tests; only check that they run on these tables.
        result_df.toArrow()


@pytest.fixture(scope="module")
def outcomes(request):
    """Run the selected cases concurrently, since with tiny tables each spends most of its time waiting."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["tables"]): pool.submit(
            check,
            case["query"],
            request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[case["tables"]]),
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
def test_query(outcomes, tables, query):
    outcomes[query, tables].result()

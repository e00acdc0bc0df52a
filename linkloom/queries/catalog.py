"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom.queries import (
    clustering,
    crawling,
    graphs,
    matrices,
    models,
    ranking,
    streams,
)
from linkloom.sources.writers import write_parquet

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (crawling, matrices, ranking, clustering, graphs, streams, models)
    for name, member in vars(module).items()
    if getattr(member, "__module__", None) == module.__name__
    and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str, output_path: str) -> None:
    """Run a built-in query on a directory of tables and write the result as Parquet under the query's name."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query {name!r}. The queries are: {', '.join(QUERIES)}"
        )
    write_parquet(QUERIES[name](spark, data_dir), f"{output_path}/{name}")

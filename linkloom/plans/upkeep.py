"""Maintenance jobs that update a stored graph or derive a new graph from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import estimates, graph, recrawl
from linkloom.sources import schemas
from linkloom.sources.readers import read_edges, read_records
from linkloom.sources.scratch import materialize
from linkloom.sources.versions import latest_version_path, write_version
from linkloom.sources.writers import write_delimited


def merge_nodes(
    spark: SparkSession,
    records_path: str,
    table_path: str,
    seed_path: str | None = None,
) -> DataFrame:
    """Upsert a crawl's cleaned products into a versioned nodes table.

    A table with no versions is initialized from the nodes at ``seed_path``. Each version also
    records every row's ``origin`` in that merge; this column is not exposed to table readers.
    """
    nodes = _read_table_or_seed(spark, table_path, seed_path, schemas.NODES)
    records = read_records(spark, records_path, schemas.RECORDS)
    return write_version(recrawl.merge_nodes(nodes, records), table_path)


def merge_edges(
    spark: SparkSession,
    records_path: str,
    nodes_path: str,
    table_path: str,
    seed_path: str | None = None,
) -> DataFrame:
    """Replace the outgoing edges of recrawled products in a versioned edges table.

    ``seed_path`` and ``origin`` behave as in ``merge_nodes``.
    """
    edges = _read_table_or_seed(spark, table_path, seed_path, schemas.EDGES)
    records = read_records(spark, records_path, schemas.RECORDS)
    nodes = read_records(spark, nodes_path, schemas.TITLES)
    return write_version(recrawl.merge_edges(edges, records, nodes), table_path)


def symmetrize(spark: SparkSession, edges_path: str, output_path: str) -> DataFrame:
    """Write ``edges`` in both directions, without self-loops or duplicates."""
    edges = materialize(graph.symmetrize(read_edges(spark, edges_path))).frame
    write_delimited(edges, f"{output_path}/edges", graph.ENDPOINT_COLUMNS)
    return edges


def sample(
    spark: SparkSession,
    edges_path: str,
    output_path: str,
    size: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Write a reproducible uniform sample of ``edges`` for trial runs."""
    edges = estimates.sample_edges(read_edges(spark, edges_path), size, seed)
    write_delimited(edges, f"{output_path}/edges")
    return edges


def _read_table_or_seed(
    spark: SparkSession, table_path: str, seed_path: str | None, schema: str
) -> DataFrame:
    path = latest_version_path(spark, table_path) or seed_path
    if not path:
        raise FileNotFoundError(
            f"{table_path} has no version yet, so seed_path is needed"
        )
    return read_records(spark, path, schema)

"""Low-dimensional graph embeddings that place strongly linked products close together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from linkloom.functions.vector_blocks import unit_length
from linkloom.operators.block_matrix import BlockMatrix
from linkloom.operators.dense import gram_matrix
from linkloom.operators.graph import Graph, weighted_edges
from linkloom.operators.numbering import VertexNumbering
from linkloom.sources.scratch import checkpoint, materialize
from linkloom.sources.steps import batch_steps

DIMENSIONS = 32
SMOOTHING_STEPS = 6


def link_embeddings(
    matrix: DataFrame,
    dimensions: int = DIMENSIONS,
    step_count: int = SMOOTHING_STEPS,
    seed: int = 0,
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each id in a weighted adjacency matrix.

    Runs power iteration on a block of random vectors, stopping early so that vectors converge within
    communities but not across the whole graph. Each step sums the contributions of a product's
    neighbours in proportion to edge weight, then L2-normalizes the result. A high-degree vertex such as
    a bestseller splits its vector across many edges, so it has little influence on any one neighbour.
    Finally, whitening decorrelates the dimensions. Products with no positive-weight edge keep a random direction.
    """
    dimension_names = [f"x{i}" for i in range(dimensions)]
    ids = (
        matrix.selectExpr("explode(array(row_id, col_id)) AS asin").dropna().distinct()
    )
    symmetrize_expr = "stack(2, src, dst, dst, src) AS (src, dst)"
    edges = (
        weighted_edges(matrix)
        .where("src != dst")
        .selectExpr(symmetrize_expr, "log1p(weight) AS weight")
    )
    graph = Graph.of(
        materialize(edges.union(ids.selectExpr("asin", "asin", "1D"))).frame
    )
    initial_values = (
        xxhash64(lit(seed), lit(name), "asin") / 1e19 for name in dimension_names
    )
    numbering = VertexNumbering.of(graph)
    vectors = numbering.table
    vector_col = array(*initial_values)
    with BlockMatrix.of(
        numbering, graph.coded.transition_matrix(), dimensions
    ) as transitions:
        for step_batch in batch_steps(step_count):
            vectors, vector_col = checkpoint(
                transitions.iterate(vectors, vector_col, unit_length, len(step_batch))
            ).frame, col("vector")
    embeddings = vectors.select(
        col("number").cast("bigint").alias("asin"), vector_col.alias("embedding")
    )
    return numbering.decode(_whiten_vectors(embeddings, dimensions), "asin")


def _whiten_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    gram = np.zeros((dimensions, dimensions))
    for row_no, col_no, value in gram_matrix(
        vectors, "embedding", dimensions
    ).collect():
        gram[row_no - 1, col_no - 1] = value
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    whitening_matrix = (
        eigenvectors
        / np.sqrt(eigenvalues + 1e-3 * eigenvalues.mean() + 1e-12)
        @ eigenvectors.T
    )

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened = (
                batch["embedding"].flatten().to_numpy().reshape(-1, dimensions)
                @ whitening_matrix
            )
            whitened /= np.maximum(
                np.linalg.norm(whitened, axis=1, keepdims=True), 1e-300
            )
            embeddings = pa.ListArray.from_arrays(
                np.arange(len(whitened) + 1) * dimensions, whitened.ravel()
            )
            yield pa.record_batch([batch["asin"], embeddings], ["asin", "embedding"])

    return vectors.mapInArrow(whiten, "asin bigint, embedding array<double>")

"""Test matrix multiplication over blocks of neighbouring vertices against dense NumPy results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from linkloom.functions.vector_blocks import unit_length
from linkloom.learning.embeddings import link_embeddings
from linkloom.operators import block_matrix
from linkloom.operators.block_matrix import BlockMatrix
from linkloom.operators.graph import Graph
from linkloom.operators.numbering import VertexNumbering
from linkloom.operators.walks import stationary_ranks
from linkloom.sources import schemas
from linkloom.sources.scratch import create_literal_df
from tests.comparison import to_sorted_rows
from tests.samples import COMMUNITY_GRAPH


@pytest.fixture
def sent_vectors(monkeypatch):
    """Record the number of vectors shuffled by the first matrix multiplication."""
    shuffle_counts = []
    original_by_block = block_matrix.by_block

    def by_block_spy(partials_df, num_blocks):
        if not shuffle_counts:
            shuffle_counts.append(partials_df.agg(F.sum(size("slots"))).first()[0])
        return original_by_block(partials_df, num_blocks)

    monkeypatch.setattr(block_matrix, "by_block", by_block_spy)
    return shuffle_counts


def test_multiplication_with_hubs_and_empty_blocks_matches_dense_reference(in_blocks):
    edges = [
        *COMMUNITY_GRAPH,
        *(("hub", f"leaf{n}") for n in range(50)),
        ("hub", "hub"),
        ("alone", "alone"),
    ]
    graph = Graph.of(create_literal_df(in_blocks, edges, schemas.EDGES))
    numbering = VertexNumbering.of(graph)
    vertex_index = dict(to_sorted_rows(numbering.table))
    dense = np.zeros((graph.num_vertices, graph.num_vertices))
    edges = [
        edge
        for edge in edges
        if all(vertex_index[vertex] > 300 or vertex == "hub" for vertex in edge)
    ]
    for src, dst in edges:
        dense[vertex_index[dst], vertex_index[src]] += 1
    encoded_edges_df = graph.codes.encode(
        create_literal_df(in_blocks, edges, schemas.EDGES), "src", "dst"
    )
    with BlockMatrix.of(
        numbering,
        encoded_edges_df.selectExpr("dst AS row_id", "src AS col_id", "1D AS val"),
        2,
    ) as adjacency:
        initial_vector = expr("array(1D, double(number))")
        result_rows = sorted(
            adjacency.iterate(
                numbering.table, initial_vector, unit_length, 2, with_previous=True
            ).collect()
        )
    expected_previous = unit_length(
        np.array([np.ones(len(dense)), np.arange(len(dense))]) @ dense.T
    )
    assert np.array([row.previous for row in result_rows]) == pytest.approx(
        expected_previous.T
    )
    assert np.array([row.vector for row in result_rows]) == pytest.approx(
        unit_length(expected_previous @ dense.T).T
    )


def test_embeddings_shuffle_far_fewer_vectors_than_edges(
    spark, in_blocks, sent_vectors
):
    def compute_embeddings(session):
        matrix_df = create_literal_df(
            session, [(*edge, 1.0) for edge in COMMUNITY_GRAPH], schemas.MATRIX
        )
        return np.array(
            [vector for _, vector in sorted(link_embeddings(matrix_df, 4, 2).collect())]
        )

    assert compute_embeddings(in_blocks) == pytest.approx(
        compute_embeddings(spark), abs=1e-9
    )
    assert sent_vectors[0] < len(COMMUNITY_GRAPH) / 3


def test_stationary_ranks_shuffle_far_fewer_values_than_edges(in_blocks, sent_vectors):
    ranks = dict(
        to_sorted_rows(
            stationary_ranks(
                Graph.of(create_literal_df(in_blocks, COMMUNITY_GRAPH, schemas.EDGES)),
                damping=0.4,
            )
        )
    )
    vertex_index = {asin: n for n, asin in enumerate(ranks)}
    adjacency = np.zeros((len(ranks), len(ranks)))
    for src, dst in COMMUNITY_GRAPH:
        adjacency[vertex_index[dst], vertex_index[src]] += 1
    exact_ranks = np.linalg.solve(
        np.eye(len(ranks)) - 0.4 * adjacency / adjacency.sum(axis=0),
        np.full(len(ranks), 0.6 / len(ranks)),
    )
    assert np.abs(exact_ranks - list(ranks.values())).sum() <= 0.001
    assert sent_vectors[0] < len(COMMUNITY_GRAPH) / 3

"""Neighbourhood-based processing reduces shuffling without changing results."""

import numpy as np
import pytest
from linkloom.operators.graph import Graph
from linkloom.operators.numbering import VertexNumbering
from linkloom.sources import schemas
from linkloom.sources.scratch import create_literal_df
from tests.comparison import to_sorted_rows
from tests.samples import COMMUNITY_GRAPH, write_text


def test_most_adjacent_vertices_get_nearby_indices(in_blocks):
    graph = Graph.of(create_literal_df(in_blocks, COMMUNITY_GRAPH, schemas.EDGES))
    index_by_id = dict(to_sorted_rows(VertexNumbering.of(graph).table))
    assert sorted(index_by_id.values()) == list(range(graph.num_vertices))
    assert (
        np.mean(
            [
                abs(index_by_id[a] - index_by_id[b]) < 30
                for a, b in COMMUNITY_GRAPH
                if "hub" not in (a, b)
            ]
        )
        > 0.9
    )

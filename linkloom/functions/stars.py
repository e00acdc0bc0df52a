"""Reduce a partition's edges to star graphs that preserve its connected components."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each edge needs about 150 bytes of working memory.
EDGE_BUFFER_SIZE = 200_000


def stars(edges: Iterator[pa.RecordBatch], mask: int) -> Iterator[pa.RecordBatch]:
    """Convert integer edges ``(src, dst)`` to one star per connected component, rooted at the smallest ``id ^ mask``.

    Edges are processed in fixed-size chunks, so a component that spans several chunks gets a star in each.
    """
    for chunk in _iter_edge_chunks(edges):
        masked_ids, endpoints = np.unique(chunk ^ mask, return_inverse=True)
        parent = np.arange(len(masked_ids))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
        leaves = np.flatnonzero(parent != np.arange(len(masked_ids)))
        yield pa.record_batch(
            [masked_ids[parent[leaves]] ^ mask, masked_ids[leaves] ^ mask],
            ["src", "dst"],
        )


def _iter_edge_chunks(edges: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield edge endpoints in fixed-size chunks, regardless of input batch size. All chunks reuse the same buffer."""
    buffer = np.empty((2, EDGE_BUFFER_SIZE), np.int64)
    offset = 0
    for batch in edges:
        while len(batch):
            num_rows = min(len(batch), EDGE_BUFFER_SIZE - offset)
            buffer[:, offset : offset + num_rows] = [
                column.to_numpy() for column in batch[:num_rows].columns
            ]
            batch, offset = batch[num_rows:], offset + num_rows
            if offset == EDGE_BUFFER_SIZE:
                yield buffer
                offset = 0
    if offset:
        yield buffer[:, :offset]

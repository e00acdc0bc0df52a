"""Executor-side multiplication of a sparse matrix block by the vectors of a vertex range.

A block receives partial vectors ``(block, slots[], values[])`` and sums them by slot. The slots hold
the block's local vertices, then all hubs, then the local vertices again for the previous iteration's vectors.
In memory, vectors are stored as an array of shape ``(dimensions, slots)``.
"""

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PostprocessFn = Callable[[np.ndarray], np.ndarray]


class BlockLayout(NamedTuple):
    """Range partitioning of ``vertices`` vertices into ``blocks`` blocks of equal ``width``.

    The sorted ``hubs`` are replicated to every block.
    """

    vertices: int
    blocks: int
    width: int
    hubs: np.ndarray
    dimensions: int


def unit_length(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each vector, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-300)


def multiply(
    entries: pa.Table,
    partials: pa.Table,
    layout: BlockLayout,
    postprocess: PostprocessFn | None,
    keep_previous: bool,
) -> pa.Table:
    """Multiply a block's matrix ``entries`` by its vectors and return the product as partial vectors.

    If ``keep_previous`` is set, the output also includes the input vectors.
    """
    block = entries["block"][0].as_py()
    width = layout.width
    hubs = layout.hubs
    vectors = _sum_partial_vectors(partials, layout, width + len(hubs))
    vectors = postprocess(vectors) if postprocess else vectors
    rows, columns, weights = (
        pc.list_flatten(entries[name]).to_numpy()
        for name in ("row_id", "col_id", "val")
    )
    source_slots = _slot_indices(columns, layout)
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    sums = np.stack(
        [
            np.add.reduceat(values[source_slots] * weights, row_starts)
            for values in vectors
        ],
        axis=1,
    )

    targets = rows[row_starts]
    slots = _slot_indices(targets, layout)
    non_hub_rows = np.flatnonzero(slots < width)
    hub_rows = np.flatnonzero(slots >= width)
    replica_blocks = np.arange(layout.blocks).repeat(len(hub_rows))
    replica_rows = np.tile(hub_rows, layout.blocks)
    messages = [
        _pack_partial_vectors(
            targets[non_hub_rows] // width, slots[non_hub_rows], sums[non_hub_rows]
        ),
        _pack_partial_vectors(replica_blocks, slots[replica_rows], sums[replica_rows]),
    ]
    if keep_previous:
        local_slots = _slot_indices(_block_vertex_numbers(block, layout), layout)
        messages.append(
            _pack_partial_vectors(
                np.full(len(local_slots), block),
                width + len(hubs) + np.arange(len(local_slots)),
                vectors.T[local_slots],
            )
        )
    return pa.concat_tables(messages)


def vector_rows(
    block: int,
    partials: pa.Table,
    layout: BlockLayout,
    postprocess: PostprocessFn,
    has_previous: bool,
) -> pa.Table:
    """Return ``(number, vector)`` for each vertex in a block, plus a ``previous`` column if ``has_previous`` is set."""
    vertex_numbers = _block_vertex_numbers(block, layout)
    num_current_slots = layout.width + len(layout.hubs)
    sums = _sum_partial_vectors(
        partials, layout, num_current_slots + has_previous * len(vertex_numbers)
    )
    columns = {
        "vector": postprocess(sums[:, _slot_indices(vertex_numbers, layout)])
    } | ({"previous": sums[:, num_current_slots:]} if has_previous else {})
    offsets = np.arange(len(vertex_numbers) + 1) * layout.dimensions
    list_arrays = {
        name: pa.ListArray.from_arrays(offsets, vectors.T.ravel())
        for name, vectors in columns.items()
    }
    return pa.table({"number": vertex_numbers, **list_arrays})


def _block_vertex_numbers(block: int, layout: BlockLayout) -> np.ndarray:
    return np.arange(
        block * layout.width, min((block + 1) * layout.width, layout.vertices)
    )


def _slot_indices(vertex_numbers: np.ndarray, layout: BlockLayout) -> np.ndarray:
    slots = (vertex_numbers % layout.width).astype(np.intp)
    is_hub = np.isin(vertex_numbers, layout.hubs)
    slots[is_hub] = layout.width + layout.hubs.searchsorted(vertex_numbers[is_hub])
    return slots


def _sum_partial_vectors(
    partials: pa.Table, layout: BlockLayout, num_slots: int
) -> np.ndarray:
    slots, values = (
        pc.list_flatten(partials[name]).to_numpy() for name in ("slots", "values")
    )
    return np.array(
        [
            np.bincount(slots, terms, num_slots)
            for terms in values.reshape(-1, layout.dimensions).T
        ],
        float,
    )


def _pack_partial_vectors(
    target_blocks: np.ndarray, slots: np.ndarray, vectors: np.ndarray
) -> pa.Table:
    """Pack partial vectors into one row per run of equal ``target_blocks``. Here ``vectors`` has one row per slot."""
    starts = np.flatnonzero(np.diff(target_blocks, prepend=-1))
    offsets = np.append(starts, len(slots))
    return pa.table(
        {
            "block": target_blocks[starts].astype(np.int32),
            "slots": pa.ListArray.from_arrays(offsets, slots.astype(np.int32)),
            "values": pa.ListArray.from_arrays(
                offsets * vectors.shape[1], vectors.ravel()
            ),
        }
    )

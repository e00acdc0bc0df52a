"""Executor-side label propagation for one block of vertices.

Vertices are partitioned by ``id % blocks``, and each edge is stored at both endpoints. The sending and
receiving blocks therefore both know which vertices a message covers, so only the labels are shuffled.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Vertices above this degree belong to no single community. They send label 0, which is not counted as a vote.
MAX_VOTER_LINKS = 256


class LabelPropagationConfig(NamedTuple):
    """The number of vertex ``blocks`` and the number of initial ``labels``."""

    blocks: int
    labels: int


def build_label_messages(
    edges: pa.Table, messages: pa.Table | None, config: LabelPropagationConfig
) -> pa.Table:
    """Build a ``(block, sender, labels)`` message per neighbouring block, with initial labels if ``messages`` is None."""
    ids, src_indices, dst_ids = _with_self_links(edges)
    labels = (
        ids // config.blocks % config.labels + 1
        if messages is None
        else _most_frequent_labels(src_indices, dst_ids, messages, config)
    )
    labels[np.bincount(src_indices) > MAX_VOTER_LINKS + 1] = 0
    routing_keys = np.sort(dst_ids % config.blocks * len(ids) + src_indices)
    target_blocks, vertex_indices = np.divmod(
        routing_keys[_run_starts(routing_keys)], len(ids)
    )
    starts = _run_starts(target_blocks)
    payloads = np.split(
        labels[vertex_indices].astype(np.min_scalar_type(config.labels)), starts[1:]
    )
    return pa.table(
        {
            "block": target_blocks[starts].astype(np.int32),
            "sender": pa.repeat(edges["block"][0], len(starts)),
            "labels": [payload.tobytes() for payload in payloads],
        }
    )


def final_labels(
    edges: pa.Table, messages: pa.Table, config: LabelPropagationConfig
) -> pa.Table:
    """Return the final ``(code, label)`` of each vertex in the block."""
    ids, src_indices, dst_ids = _with_self_links(edges)
    return pa.table(
        {
            "code": ids,
            "label": _most_frequent_labels(src_indices, dst_ids, messages, config),
        }
    )


def _with_self_links(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add self-loops and return the block's sorted vertex ids, plus each edge's source index and destination id."""
    src, dst = (pc.list_flatten(edges[name]).to_numpy() for name in ("src", "dst"))
    ids, src_indices = np.unique(src, return_inverse=True)
    return ids, np.append(src_indices, np.arange(len(ids))), np.append(dst, ids)


def _most_frequent_labels(
    src_indices: np.ndarray,
    dst_ids: np.ndarray,
    messages: pa.Table,
    config: LabelPropagationConfig,
) -> np.ndarray:
    """Return the most frequent label received by each vertex, breaking ties by highest label."""
    neighbours, neighbour_indices = np.unique(dst_ids, return_inverse=True)
    payload = b"".join(messages.sort_by("sender")["labels"].to_pylist())
    neighbour_labels = np.empty_like(neighbours)
    sender_order = np.argsort(neighbours % config.blocks, kind="stable")
    neighbour_labels[sender_order] = np.frombuffer(
        payload, np.min_scalar_type(config.labels)
    )
    radix = config.labels + 1
    vote_keys, counts = np.unique(
        src_indices * radix + neighbour_labels[neighbour_indices], return_counts=True
    )
    vertices, labels = np.divmod(vote_keys, radix)
    return (
        np.maximum.reduceat(
            (counts * radix + labels) * (labels > 0), _run_starts(vertices)
        )
        % radix
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))

"""Reference implementations of PageRank and Markov clustering on dense NumPy matrices."""

import numpy as np


def build_adjacency_matrix(edges) -> tuple[list[str], np.ndarray]:
    """Return the sorted vertex ids and a matrix of edge counts indexed by ``[dst, src]``."""
    ids = sorted({vertex for edge in edges for vertex in edge})
    matrix = np.zeros((len(ids), len(ids)))
    for src, dst in edges:
        matrix[ids.index(dst), ids.index(src)] += 1
    return ids, matrix


def compute_pagerank_steps(
    edges, steps: int, damping: float = 0.85
) -> list[dict[str, float]]:
    """Return the initial ranks and those after each iteration. Every vertex must have in-links and out-links."""
    ids, adjacency = build_adjacency_matrix(edges)
    vectors = [np.full(len(ids), 1 / len(ids))]
    for _ in range(steps):
        vectors.append(
            (1 - damping) / len(ids)
            + damping * adjacency / adjacency.sum(axis=0) @ vectors[-1]
        )
    return [dict(zip(ids, vector.tolist())) for vector in vectors]


def max_rank_delta(before: dict[str, float], after: dict[str, float]) -> float:
    return max(abs(after[asin] - before[asin]) for asin in after)


def compute_flow_matrices(
    edges, steps: int, inflation=1.5, epsilon=0.01, regularized=False
) -> list[np.ndarray]:
    """Return the initial flow matrix and the one after each iteration. Every vertex must have in-links."""
    ids, adjacency = build_adjacency_matrix(edges)
    with_self_loops = adjacency + np.eye(len(ids))
    matrices = [with_self_loops / with_self_loops.sum(axis=1)]
    for _ in range(steps):
        expanded = matrices[-1] @ matrices[0 if regularized else -1]
        inflated = np.where(expanded > epsilon + 1e-12, expanded, 0) ** inflation
        matrices.append(inflated / inflated.sum(axis=0))
    return matrices


def get_cluster_members(
    edges, flow: np.ndarray, min_size: int = 3
) -> list[tuple[str, str, int]]:
    """Return (attractor, member, cluster size) tuples, with one cluster per distinct row sparsity pattern."""
    ids, _ = build_adjacency_matrix(edges)
    attractors = {
        tuple(np.flatnonzero(row)): asin for asin, row in reversed(list(zip(ids, flow)))
    }
    return [
        (attractor, ids[n], len(members))
        for members, attractor in attractors.items()
        if len(members) >= min_size
        for n in members
    ]

"""Burkhard-Keller trees over 64-bit fingerprints, built and searched breadth-first.

Node 0 is the root. Every other node has a unique incoming *edge*, an integer that encodes its
parent's index and its Hamming distance to that parent.
"""

import numpy as np

from marketmart.llm.ragged import lengths_to_offsets, concat_ranges

N_DISTANCES = 65


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build(fingerprints: np.ndarray) -> np.ndarray:
    """Return the edges of all non-root nodes, as if the fingerprints were inserted in order."""
    edges = np.zeros(len(fingerprints), np.int32)
    pending = np.arange(1, len(fingerprints))
    parents = np.zeros_like(pending)
    while len(pending):
        candidate_edges = parents * N_DISTANCES + _hamming_distances(
            fingerprints[pending], fingerprints[parents]
        )
        unique_edges, first_idx, inverse_idx = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = unique_edges
        parents = pending[first_idx][inverse_idx]
        pending, parents = pending[parents != pending], parents[parents != pending]
    return edges[1:]


def search(
    fingerprints: np.ndarray, edges: np.ndarray, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe and node indices of all pairs within Hamming distance ``radius``.

    By the triangle inequality, a probe at distance d from a node can find matches only under the
    children keyed d - radius to d + radius.
    """
    children = np.argsort(edges) + 1
    edge_offsets = lengths_to_offsets(
        np.bincount(edges, minlength=len(fingerprints) * N_DISTANCES)
    )
    probe_idx = np.arange(len(probes))
    node_idx = np.zeros_like(probe_idx)
    matches = [np.empty((2, 0), np.int64)]
    while len(probe_idx):
        distance = _hamming_distances(probes[probe_idx], fingerprints[node_idx])
        is_match = distance <= radius
        matches.append(np.stack([probe_idx[is_match], node_idx[is_match]]))
        starts = edge_offsets[node_idx * N_DISTANCES + np.maximum(distance - radius, 0)]
        ends = edge_offsets[
            node_idx * N_DISTANCES + np.minimum(distance + radius + 1, N_DISTANCES)
        ]
        probe_idx = np.repeat(probe_idx, ends - starts)
        node_idx = children[concat_ranges(starts, ends - starts)]
    return tuple(np.concatenate(matches, axis=1))

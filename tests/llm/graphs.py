"""Brute-force reference implementation of connected components."""

import numpy as np


def min_id_by_component(ids: np.ndarray, adjacency: np.ndarray) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component, given the adjacency matrix."""
    min_ids = ids
    while (
        (propagated := np.where(adjacency, min_ids, min_ids[:, None]).min(axis=1))
        < min_ids
    ).any():
        min_ids = np.minimum(min_ids, propagated)
    return dict(zip(ids.tolist(), min_ids.tolist()))

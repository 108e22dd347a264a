"""Connected components of the few links that one task holds."""

from __future__ import annotations

import numpy as np


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes ``0..count-1``, the smallest node reachable over the given links."""
    roots = np.arange(count)
    while True:
        low = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, roots[left], low)
        np.minimum.at(roots, roots[right], low)
        while (shorter := roots[roots]).tobytes() != roots.tobytes():
            roots = shorter
        if np.array_equal(roots[left], roots[right]):
            return roots

"""Connected groups among the rows of one task, so that a task returns a forest, not all its links."""

from __future__ import annotations

import numpy as np


def merge_links(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of rows ``i`` and ``j``; ``roots`` gives each row's smallest group member."""
    while len(i):
        a, b = roots[i], roots[j]
        apart = a != b
        if not apart.any():
            break
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = roots[roots]
            if np.array_equal(up, roots):
                break
            roots = up
    return roots

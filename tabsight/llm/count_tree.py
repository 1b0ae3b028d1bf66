"""An R-tree over group-count vectors, joined with itself under an overlap bound.

Each point is a set's number of elements per hash group.  Two sets cannot share more
elements than the sum over the groups of the smaller count.  The same sum over the
upper corners of two boxes bounds every pair below them, so whole branches drop out.
"""

from __future__ import annotations

import numpy as np

FANOUT = 16


def least_overlap(size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Smallest intersection with which sets of these sizes reach ``percent`` of their union."""
    return -(-percent * (size_a + size_b) // (100 + percent))


class CountTree:
    """Boxes over points packed in order of size, then of the most varying groups."""

    def __init__(self, counts: np.ndarray) -> None:
        sizes = counts.sum(1)
        spread = np.argsort(-counts.var(0), kind="stable")[:2]
        self.order = np.lexsort((counts[:, spread[1]], counts[:, spread[0]], sizes))
        self.levels = [(counts[self.order], sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > 1:
            top, low, high = self.levels[-1]
            at = np.arange(0, len(top), FANOUT)
            self.levels.append((np.maximum.reduceat(top, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at)))

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (i, j) of all pairs of different points that the bound can't rule out."""
        a = b = np.zeros(1, dtype=np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            top, low, high = self.levels[depth]
            if depth < len(self.levels) - 1:
                child = np.arange(FANOUT)
                a, b = (np.repeat(a[:, None] * FANOUT + child, FANOUT, 1).ravel(),
                        np.tile(b[:, None] * FANOUT + child, (1, FANOUT)).ravel())
                keep = (a <= b) & (b < len(top))
                a, b = a[keep], b[keep]
            kept = []
            for lo in range(0, len(a), 1 << 16):
                x, y = a[lo:lo + (1 << 16)], b[lo:lo + (1 << 16)]
                # the smallest union any pair below can have is the larger of the smallest sizes
                need = np.maximum(least_overlap(low[x], low[y], percent), -(-percent * np.maximum(low[x], low[y]) // 100))
                bound = np.minimum(np.minimum(top[x], top[y]).sum(1), np.minimum(high[x], high[y]))
                kept.append((x[bound >= need], y[bound >= need]))
            a, b = (np.concatenate(k) for k in zip(*kept, strict=True)) if kept else (a, b)
        different = a != b
        return self.order[a[different]], self.order[b[different]]

"""Packed R-tree over count vectors, for pairs that may overlap enough.

The overlap of two sets is at most the sum of the smaller of their two counts
in every group.  The same sum over the upper corners of two boxes bounds all
pairs between them, so whole branches are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FAN_OUT = 16


class CountTree:
    """R-tree over the rows of ``counts``, packed bottom-up in order of set size and coordinates."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.counts, self.sizes = counts, sizes
        keys = [counts[:, g] for g in range(min(3, counts.shape[1]))]
        self.order = np.lexsort([*keys, sizes])
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # upper corner and smallest set of each box
        corner, least = counts[self.order], sizes[self.order]
        while len(corner) > 1:
            starts = np.arange(0, len(corner), FAN_OUT)
            corner, least = np.maximum.reduceat(corner, starts), np.minimum.reduceat(least, starts)
            self.levels.append((corner, least))

    def pairs(self, share: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows whose bound reaches ``share`` of their summed sizes; the earlier row first."""
        if not self.levels:
            return
        boxes = np.zeros((1, 2), np.int64)
        for corner, least in [*self.levels[-2::-1], (self.counts[self.order], self.sizes[self.order])]:
            survivors = []
            for part in np.array_split(boxes, len(boxes) // 2048 + 1):
                a, b = np.repeat(part[:, 0], FAN_OUT**2), np.repeat(part[:, 1], FAN_OUT**2)
                inner = np.tile(np.arange(FAN_OUT**2), len(part))
                a, b = a * FAN_OUT + inner // FAN_OUT, b * FAN_OUT + inner % FAN_OUT
                fits = (a <= b) & (b < len(corner))
                a, b = a[fits], b[fits]
                for x, y in zip(np.array_split(a, len(a) // 65536 + 1), np.array_split(b, len(a) // 65536 + 1), strict=True):
                    bound = np.minimum(corner[x], corner[y]).sum(axis=1, dtype=np.int64)
                    good = bound >= share * (least[x] + least[y]) - 1e-6
                    survivors.append(np.stack([x[good], y[good]], axis=1))
            boxes = np.concatenate(survivors)
        boxes = boxes[boxes[:, 0] != boxes[:, 1]]
        yield self.order[boxes[:, 0]], self.order[boxes[:, 1]]

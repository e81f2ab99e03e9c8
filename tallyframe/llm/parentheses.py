"""A tree as a sequence of balanced parentheses, in depth-first order.

An opening parenthesis stands for a node and the matching closing one for the end of its subtree. The
excess (openings minus closings so far) has its least and greatest value kept for blocks of 1, 2, 4, ...
symbols, so that matching parentheses are found without a walk through what lies between them.
"""

from __future__ import annotations

import numpy as np

_FAR = np.iinfo(np.int64).max


class Parentheses:
    """``bits`` holds 1 for every opening and 0 for every closing parenthesis of one balanced sequence."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits.astype(bool)
        self.opens = np.flatnonzero(self.bits)
        low = high = np.cumsum(2 * bits.astype(np.int64) - 1)
        self.blocks = []
        while True:
            if len(low) % 2:
                low, high = np.append(low, _FAR), np.append(high, -_FAR)
            self.blocks.append((low, high))
            if len(low) == 2:
                break
            low, high = np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])

    def _holds(self, level: int, block: np.ndarray, excess: np.ndarray) -> np.ndarray:
        low, high = self.blocks[level]
        inside = np.minimum(block, len(low) - 1)
        return (block < len(low)) & (low[inside] <= excess) & (excess <= high[inside])

    def closes(self) -> np.ndarray:
        """The position of the matching closing parenthesis of every node."""
        wanted = self.blocks[0][0][self.opens] - 1
        block, level = self.opens + 1, np.zeros(len(self.opens), dtype=np.int64)
        searching = np.arange(len(self.opens))
        for k in range(len(self.blocks)):  # up, to the first block that reaches the wanted excess
            here, excess = block[searching], wanted[searching]
            found = self._holds(k, here, excess)
            beside = ~found & (here % 2 == 0) & self._holds(k, here + 1, excess)
            block[searching] = here + beside
            level[searching] = k
            on = ~(found | beside)
            searching = searching[on]
            block[searching] = here[on] // 2 + 1
            if not len(searching):
                break
        for k in range(int(level.max(initial=0)) - 1, -1, -1):  # down, to the first symbol in it
            inner = np.flatnonzero(level > k)
            left = block[inner] * 2
            block[inner] = left + ~self._holds(k, left, wanted[inner])
        return block

    def leaves(self) -> np.ndarray:
        """Whether each node's parenthesis is closed at once."""
        return ~self.bits[self.opens + 1]


def subtree_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over every node's subtree; nodes are in depth-first order."""
    before = np.concatenate([[0], np.cumsum(values)])
    nodes = np.arange(len(sizes))
    return before[nodes + sizes] - before[nodes]


def subtree_minima(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The least of ``values`` in every node's subtree, from two overlapping runs of 1, 2, 4, ... nodes."""
    out = values.copy()
    runs, width = values, 1
    while 2 * width <= sizes.max(initial=0):
        runs = np.minimum(runs[:-width], runs[width:])
        width *= 2
        fits = np.flatnonzero((sizes >= width) & (sizes < 2 * width))
        out[fits] = np.minimum(runs[fits], runs[fits + sizes[fits] - width])
    return out


def parents(depths: np.ndarray) -> np.ndarray:
    """Every node's parent (-1 for the first): the last node before it that is one level higher."""
    count = len(depths)
    by_level = np.sort(depths * count + np.arange(count))
    at = np.searchsorted(by_level, (depths - 1) * count + np.arange(count)) - 1
    return np.where(depths > 0, by_level[at] % count, -1)

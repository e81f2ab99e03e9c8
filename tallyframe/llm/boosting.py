"""Gradient-boosted decision trees for yes-or-no labels, on features cut into bins."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 16


class Tree(NamedTuple):
    """A full binary tree: feature and bin of every inner node, value of every leaf."""

    features: np.ndarray
    bins: np.ndarray
    values: np.ndarray


class Model(NamedTuple):
    """Bin edges by feature, the score to start from, and the trees."""

    edges: np.ndarray
    start: float
    trees: list[Tree]


def _binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(edges[f], x[:, f], side="right") for f in range(x.shape[1])], axis=1).astype(np.uint8)


def _leaves(binned: np.ndarray, tree: Tree) -> np.ndarray:
    at = np.zeros(len(binned), dtype=np.int64)
    rows = np.arange(len(binned))
    for _ in range(int(np.log2(len(tree.values)))):
        at = 2 * at + 1 + (binned[rows, tree.features[at]] > tree.bins[at])
    return at - len(tree.features)


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, smooth: float = 1.0) -> Model:
    """Fits ``trees`` trees of ``depth`` levels to labels 0 and 1 by Newton steps on the logistic loss."""
    count, width = x.shape
    edges = np.stack([np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1]) if len(np.unique(x[:, f])) > 2
                      else np.full(BINS - 1, (x[:, f].min() + x[:, f].max()) / 2) for f in range(width)])
    binned = _binned(x, edges)
    cells = binned + np.arange(width) * (BINS + 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score, found = np.full(count, start), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = y - chance, chance * (1 - chance)
        inner = 2 ** depth - 1
        features, bins, at = np.zeros(inner, dtype=np.int64), np.full(inner, BINS, dtype=np.int64), np.zeros(count, dtype=np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            where = ((at - first)[:, None] * (width * (BINS + 1)) + cells).ravel()
            size = nodes * width * (BINS + 1)
            g, h = (np.bincount(where, np.repeat(v, width), size).reshape(nodes, width, BINS + 1).cumsum(axis=2) for v in (slope, bend))
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + smooth) + (whole_g - g) ** 2 / (whole_h - h + smooth) - whole_g ** 2 / (whole_h + smooth)
            best = gain.reshape(nodes, -1).argmax(axis=1)
            features[first:first + nodes], bins[first:first + nodes] = np.divmod(best, BINS + 1)
            at = 2 * at + 1 + (binned[np.arange(count), features[at]] > bins[at])
        leaf = at - inner
        values = rate * np.bincount(leaf, slope, 2 ** depth) / (np.bincount(leaf, bend, 2 ** depth) + smooth)
        found.append(Tree(features, bins, values))
        score += values[leaf]
    return Model(edges, start, found)


def predict(model: Model, x: np.ndarray) -> np.ndarray:
    """The log odds of label 1 for each row."""
    binned = _binned(x, model.edges)
    return model.start + sum((tree.values[_leaves(binned, tree)] for tree in model.trees), np.zeros(len(x)))

"""Generalised additive model with pairwise interactions for binary labels.

Each feature, and each chosen pair of features, has a lookup table over its
bins.  Shallow trees are fitted to the remaining error of one table after the
other, in many small rounds, and added to the tables; a score is the logistic
function of the tables' entries for a row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
PAIR_BINS = 8
ROUNDS = 120
PAIR_ROUNDS = 40
PAIRS = 6
RATE = 0.15
# Prior weight in a leaf, against extreme values from a few rows.
SHRINK = 2.0


def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a histogram of gradients and curvatures."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gr, hr = g.sum() - gl, h.sum() - hl
    gain = gl**2 / (hl + SHRINK) + gr**2 / (hr + SHRINK)
    k = int(np.argmax(gain))
    return float(gain[k]), k + 1


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Leaf values, by bin, of a tree with up to four leaves."""
    out = np.zeros(len(g))
    _, k = _split(g, h)
    for a, b in ((0, k), (k, len(g))):
        cuts = [a, b] if b - a < 2 else [a, a + _split(g[a:b], h[a:b])[1], b]
        for x, y in zip(cuts, cuts[1:]):
            out[x:y] = g[x:y].sum() / (h[x:y].sum() + SHRINK)
    return out


def _grid_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a tree that cuts rows once and then each part's columns once."""
    best, value = -1.0, np.zeros_like(g)
    for k in range(1, len(g)):
        cuts = [_split(g[s].sum(0), h[s].sum(0)) for s in (slice(k), slice(k, None))]
        if cuts[0][0] + cuts[1][0] > best:
            best, value = cuts[0][0] + cuts[1][0], np.zeros_like(g)
            for s, (_, c) in zip((slice(k), slice(k, None)), cuts):
                for t in (slice(c), slice(c, None)):
                    value[s, t] = g[s, t].sum() / (h[s, t].sum() + SHRINK)
    return best, value


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    coarse_edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    grids: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from rows ``x`` and labels ``y`` (0 or 1); one label alone gives its smoothed share as every score."""
        n, width = x.shape
        edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.zeros(0) for f in range(width)]
        coarse = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, PAIR_BINS + 1)[1:-1])) if n else np.zeros(0) for f in range(width)]
        share = (y.sum() + 0.5) / (n + 1)
        model = cls(edges, coarse, float(np.log(share / (1 - share))), np.zeros((width, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
        if not 0 < y.sum() < n:
            return model
        bins, cells = model._bins(x, edges), model._bins(x, coarse)
        logit = np.full(n, model.base)

        def histograms(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-logit))
            return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

        for _ in range(ROUNDS):
            for f in range(width):
                step = RATE * _tree(*histograms(bins[f], BINS))
                model.tables[f] += step
                logit += step[bins[f]]
        shape = (PAIR_BINS, PAIR_BINS)
        both = {(a, b): cells[a] * PAIR_BINS + cells[b] for a in range(width) for b in range(a + 1, width)}
        gains = {p: _grid_tree(*(t.reshape(shape) for t in histograms(at, PAIR_BINS**2)))[0] for p, at in both.items()}
        model.pairs = sorted(gains, key=lambda p: (-gains[p], p))[:PAIRS]
        model.grids = np.zeros((len(model.pairs), *shape))
        for _ in range(PAIR_ROUNDS):
            for k, p in enumerate(model.pairs):
                step = RATE * _grid_tree(*(t.reshape(shape) for t in histograms(both[p], PAIR_BINS**2)))[1]
                model.grids[k] += step
                logit += step.ravel()[both[p]]
        return model

    @staticmethod
    def _bins(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        logit = np.full(len(x), self.base)
        for table, at in zip(self.tables, self._bins(x, self.edges)):
            logit += table[at]
        cells = self._bins(x, self.coarse_edges)
        for (a, b), grid in zip(self.pairs, self.grids):
            logit += grid[cells[a], cells[b]]
        return 1 / (1 + np.exp(-logit))

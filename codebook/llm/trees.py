"""Gradient-boosted trees in flat numpy arrays, with monotonic constraints on chosen features.

Models are fitted on a bounded sample on the driver and score whole Arrow
batches on the executors.  A tree of depth d is an array of 2**(d+1) - 1 nodes;
the children of node i are 2i + 1 and 2i + 2, so scoring is d array look-ups.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Per tree and inner node the feature and threshold (values above go right); per tree and leaf the value."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row of features."""
        total, at, inner = np.full(len(rows), self.base), np.arange(len(rows)), self.feature.shape[1]
        levels = (inner + 1).bit_length() - 1
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(levels):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        return 1 / (1 + np.exp(-self.scores(rows)))


def fit(rows: np.ndarray, labels: np.ndarray, monotone: dict[int, int] | None = None, trees: int = 60, depth: int = 3,
        rate: float = 0.2, bins: int = 64, penalty: float = 5.0) -> Forest:
    """Boosted trees for 0/1 labels under logistic loss.

    ``monotone`` maps a feature to +1 or -1 if scores may only rise or fall with
    it.  Without rows, or with one label only, the model is a constant.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    base, width, inner = float(np.log(share / (1 - share))), rows.shape[1], 2**depth - 1
    if len(set(labels.tolist())) < 2:
        return Forest(base, *(np.zeros((0, n)) for n in (inner, inner, inner + 1)))
    sign = np.array([(monotone or {}).get(f, 0) for f in range(width)])[None, :, None]
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, x, "left") for e, x in zip(edges, rows.T)], axis=1)
    cell = binned + np.arange(width) * bins
    total, chosen = np.full(len(rows), base), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = chance - labels, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        feature, threshold, cut = np.zeros(inner, np.int64), np.full(inner, np.inf), np.full(inner, bins)
        low, high, value = np.full(1, -np.inf), np.full(1, np.inf), np.zeros(1)
        for level in range(depth):
            count = 2**level
            index = (node[:, None] * width * bins + cell).ravel()
            g, h = (np.cumsum(np.bincount(index, np.repeat(x, width), count * width * bins).reshape(count, width, bins), axis=2)
                    for x in (slope, weight))

            def best(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                out = np.clip(-g / (h + penalty), low[:, None, None], high[:, None, None])
                return out, -(g * out + 0.5 * (h + penalty) * out**2)

            (left, gain_left), (right, gain_right) = best(g, h), best(g[:, :, -1:] - g, h[:, :, -1:] - h)
            whole, gain_whole = best(g[:, :, -1:], h[:, :, -1:])
            gain = np.where((right - left) * sign < 0, -np.inf, gain_left + gain_right - gain_whole)[:, :, :-1]
            pick = gain.reshape(count, -1).argmax(axis=1)
            f, b, at = pick // (bins - 1), pick % (bins - 1), np.arange(count)
            split = gain[at, f, b] > 1e-9
            here = count - 1 + at
            feature[here], cut[here] = f, np.where(split, b, bins)
            threshold[here] = np.where(split, edges[f, b], np.inf)
            ends = [np.where(split, x[at, f, b], whole[at, 0, 0]) for x in (left, right)]
            middle, side = (ends[0] + ends[1]) / 2, np.where(split, sign[0, f, 0], 0)
            bounds = [(np.where(side < 0, middle, low), np.where(side > 0, middle, high)),
                      (np.where(side > 0, middle, low), np.where(side < 0, middle, high))]
            low, high = (np.stack([bounds[0][k], bounds[1][k]], axis=1).ravel() for k in (0, 1))
            value = np.stack(ends, axis=1).ravel()
            node = 2 * node + (binned[np.arange(len(rows)), feature[count - 1 + node]] > cut[count - 1 + node])
        total = total + rate * value[node]
        chosen.append((feature, threshold, rate * value))
    return Forest(base, *(np.stack(part) for part in zip(*chosen)))

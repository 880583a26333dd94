"""Gradient-boosted regression trees for a binary label, small enough to travel with a task."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of fixed depth, each an array of (feature, cut) for its inner nodes and leaf values.

    Node i has children 2i + 1 (value <= cut) and 2i + 2.
    """

    depth: int = 3
    rate: float = 0.3
    bias: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def _leaves(self, feature: np.ndarray, cut: np.ndarray, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        return node - len(feature)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.bias)
        for feature, cut, value in self.trees:
            total += value[self._leaves(feature, cut, x)]
        return 1 / (1 + np.exp(-total))

    def fit(self, x: np.ndarray, y: np.ndarray, trees: int = 40) -> BoostedTrees:
        """Second-order boosting of the log-loss; cuts are tried at up to 16 quantiles."""
        self.bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 17)[:-1])) for column in x.T]
        inner = 2 ** self.depth - 1
        for _ in range(trees):
            p = self.predict(x)
            gradient, weight = y - p, p * (1 - p)
            feature, cut = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
            rows = {0: np.arange(len(x))}
            for node in range(inner):
                here = rows.pop(node)
                best = 1e-9
                g, w = gradient[here].sum(), weight[here].sum() + 1
                for f, options in enumerate(cuts):
                    left = x[here, f][:, None] <= options
                    gl, wl = gradient[here] @ left, weight[here] @ left + 1
                    gain = gl ** 2 / wl + (g - gl) ** 2 / (w - wl + 2) - g ** 2 / w
                    if len(gain) and gain.max() > best:
                        best = gain.max()
                        feature[node], cut[node] = f, options[gain.argmax()]
                right = x[here, feature[node]] > cut[node]
                rows[2 * node + 1], rows[2 * node + 2] = here[~right], here[right]
            value = np.array([self.rate * gradient[r].sum() / (weight[r].sum() + 1)
                              for _, r in sorted(rows.items())])
            self.trees.append((feature, cut, value))
        return self

"""Linear-chain conditional random field with two labels and sparse binary features."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field

Features = list[str]


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


@dataclass
class Chain:
    """`emit[f]` favours label 1 for a position with feature f; `move[a][b]` a step from a to b."""

    emit: dict[str, float] = field(default_factory=dict)
    move: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def _emissions(self, items: list[Features]) -> list[float]:
        return [sum(self.emit.get(f, 0.0) for f in features) for features in items]

    def decode(self, items: list[Features]) -> list[int]:
        """The likeliest labels, by the Viterbi algorithm."""
        if not items:
            return []
        scores, back = (0.0, 0.0), []
        (m00, m01), (m10, m11) = self.move
        for i, e in enumerate(self._emissions(items)):
            zero, one = scores
            if i == 0:
                scores = (0.0, e)
                continue
            back.append((int(one + m10 > zero + m00), int(one + m11 > zero + m01)))
            scores = (max(zero + m00, one + m10), e + max(zero + m01, one + m11))
        labels = [int(scores[1] > scores[0])]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]

    def fit(self, pages: list[tuple[list[Features], list[int]]], rounds: int = 12, rate: float = 0.3) -> Chain:
        """Ascend the log-likelihood page by page with AdaGrad steps."""
        squares: dict = defaultdict(lambda: 1e-3)
        for _ in range(rounds):
            for items, labels in pages:
                if not items:
                    continue
                e, m = self._emissions(items), self.move
                ahead = [(0.0, e[0])]
                for x in e[1:]:
                    z, o = ahead[-1]
                    ahead.append((_log_sum(z + m[0][0], o + m[1][0]), x + _log_sum(z + m[0][1], o + m[1][1])))
                behind = [(0.0, 0.0)]
                for x in reversed(e[1:]):
                    z, o = behind[-1]
                    behind.append((_log_sum(m[0][0] + z, m[0][1] + x + o), _log_sum(m[1][0] + z, m[1][1] + x + o)))
                behind.reverse()
                total = _log_sum(*ahead[-1])
                steps: dict = defaultdict(float)
                for i, features in enumerate(items):
                    error = labels[i] - math.exp(ahead[i][1] + behind[i][1] - total)
                    for f in features:
                        steps[f] += error
                    if i:
                        for a in (0, 1):
                            for b in (0, 1):
                                p = math.exp(ahead[i - 1][a] + m[a][b] + b * e[i] + behind[i][b] - total)
                                steps[a, b] += (labels[i - 1] == a and labels[i] == b) - p
                for key, step in steps.items():
                    squares[key] += step * step
                    change = rate * step / math.sqrt(squares[key])
                    if isinstance(key, tuple):
                        self.move[key[0]][key[1]] += change
                    else:
                        self.emit[key] = self.emit.get(key, 0.0) + change
        return self

"""The last-value stand-in model.

It forecasts the current measurement and scores a change of 0.1 or more as fully
anomalous. Its outputs are simple functions of the series, so ordering, state and
restarts of the scoring jobs can be checked exactly against SQL.
"""

from __future__ import annotations

import struct

import numpy as np


class LastValueModel:
    kind = "last_value"

    def __init__(self, scale: float = 0.1):
        self.scale = scale
        self.previous: float | None = None

    def step(self, bucket: int, centre: int, value: float) -> tuple[float, float]:
        raw = 0.0 if self.previous is None else min(1.0, abs(value - self.previous) / self.scale)
        self.previous = value
        return value, raw

    def run(self, buckets: np.ndarray, centres: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Steps over many rows."""
        if not len(values):
            return values, values
        first = values[0] if self.previous is None else self.previous
        self.previous = float(values[-1])
        return values, np.minimum(1.0, np.abs(np.diff(values, prepend=first)) / self.scale)

    def to_bytes(self) -> bytes:
        has = self.previous is not None
        return struct.pack(">d?d", self.scale, has, self.previous if has else 0.0)

    @classmethod
    def from_bytes(cls, blob: bytes) -> "LastValueModel":
        scale, has, prev = struct.unpack(">d?d", blob)
        model = cls(scale)
        model.previous = prev if has else None
        return model

"""Words and runs of words of many texts as 64-bit hashes, computed on whole batches.

Words are runs of characters other than space, tab, newline, vertical tab, form feed and
carriage return. Hashes are polynomials over bytes (or over word hashes) modulo 2**64,
taken from running sums, so that a run of any length costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Bytes hashed at once; a longer text is hashed on its own.
PIECE = 1 << 21
_IS_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        def run(base: int) -> np.ndarray:
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            return np.multiply.accumulate(factors)
        _powers = run(_BASE), run(pow(_BASE, -1, 1 << 64))
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each hash over all its bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class RunHashes:
    """Hashes of any runs of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        power, self.inverse = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


@dataclass
class Words:
    """Word hashes of some texts; those of text i are words[first[i]:first[i + 1]]."""

    index: range
    words: np.ndarray
    first: np.ndarray

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) of each run of `size` words within a text, in order."""
        text = np.repeat(np.arange(len(self.index)), np.diff(self.first))
        starts = np.flatnonzero(text[:len(text) - size + 1] == text[size - 1:]) if len(text) >= size else \
            np.zeros(0, np.int64)
        return text[starts], RunHashes(self.words).of(starts, starts + size)

    def shingles(self, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) of the distinct runs of `size` words of each text, sorted; a text
        with fewer words has all of them as its one run."""
        text, runs = self.runs(size)
        short = np.flatnonzero((np.diff(self.first) > 0) & (np.diff(self.first) < size))
        if len(short):
            whole = RunHashes(self.words).of(self.first[short], self.first[short + 1])
            text, runs = np.concatenate([text, short]), np.concatenate([runs, whole])
        order = np.lexsort((runs, text))
        text, runs = text[order], runs[order]
        new = np.ones(len(runs), bool)
        new[1:] = (text[1:] != text[:-1]) | (runs[1:] != runs[:-1])
        return text[new], runs[new]


def pieces(sizes: list[int], limit: int = PIECE) -> Iterator[range]:
    """Ranges of consecutive items whose sizes sum up to `limit` at most, or of one item."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield range(start, i)
            start, total = i, 0
        total += size + 1
    if start < len(sizes):
        yield range(start, len(sizes))


def hash_words(texts: list[str | None], lower: bool = False, limit: int = PIECE) -> Iterator[Words]:
    """Word hashes of the texts, some texts at a time; a null text has no words. `lower`
    turns A to Z into small letters first; `limit` bounds the bytes hashed at once."""
    data = [(t or "").encode() for t in texts]
    for part in pieces([len(d) for d in data], limit):
        sizes = np.array([len(data[i]) + 1 for i in part])
        buffer = np.frombuffer(b" ".join([*(data[i] for i in part), b""]), np.uint8)
        if lower:
            buffer = _LOWER[buffer]
        edges = np.flatnonzero(np.diff(_IS_SPACE[buffer], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
        yield Words(part, RunHashes(_VALUES[buffer]).of(starts, ends), first)

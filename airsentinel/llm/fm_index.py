"""FM-index over short sequences of byte symbols, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts any symbol in any prefix of a byte sequence; eight levels of packed bits."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(7, -1, -1):
            ones = (symbols >> bit) & 1
            words = np.packbits(ones, bitorder="little")
            words = np.concatenate([words, np.zeros(16 - len(words) % 8, np.uint8)]).view(np.uint64)
            before = np.zeros(len(words) + 1, np.int64)
            np.cumsum(np.bitwise_count(words), out=before[1:])
            zeros = len(symbols) - int(ones.sum())
            self.levels.append((words, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def count(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start = np.zeros_like(end)
        for bit, (words, before, zeros) in zip(range(7, -1, -1), self.levels):
            one = ((symbol >> bit) & 1).astype(bool)
            moved = []
            for at in (start, end):
                word = at >> 6
                mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                rank = before[word] + np.bitwise_count(words[word] & mask)
                moved.append(np.where(one, zeros + rank, at - rank))
            start, end = moved
        return end - start


class FMIndex:
    """Index of sequences that each end with symbol 0, which occurs nowhere else."""

    def __init__(self, text: np.ndarray):
        ends = np.flatnonzero(text == 0)
        left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(text))  # to the end of the sequence
        # Ranks by the first seven symbols, then by twice as many each time; nothing counts beyond an end.
        key, span = np.zeros(len(text), np.int64), 7
        for step in range(span):
            inside = np.flatnonzero(left >= step)
            key[inside] |= text[inside + step].astype(np.int64) << 8 * (span - 1 - step)
        rank = self._ranks(key)
        while span <= left.max(initial=0):
            key = rank * (len(text) + 1)
            inside = np.flatnonzero(left >= span)
            key[inside] += rank[inside + span] + 1
            rank = self._ranks(key)
            span *= 2
        self.suffixes = np.argsort(rank * len(text) + np.arange(len(text)))
        self.tree = WaveletTree(text[self.suffixes - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=256))])

    @staticmethod
    def _ranks(key: np.ndarray) -> np.ndarray:
        order = np.argsort(key)
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        return rank

    def search(self, patterns: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """For each row of symbols the range of `suffixes` that begin with it, found by
        extending the match to the left, symbol by symbol. A pattern is given up, with an
        empty range, as soon as its match so far occurs fewer than `least` times."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.suffixes), np.int64)
        live = np.arange(len(patterns))
        for symbols in patterns.T[::-1]:
            symbol = symbols[live]
            low[live] = self.smaller[symbol] + self.tree.count(symbol, low[live])
            high[live] = self.smaller[symbol] + self.tree.count(symbol, high[live])
            rare = high[live] - low[live] < least
            high[live[rare]] = low[live[rare]]
            live = live[~rare]
        return low, high

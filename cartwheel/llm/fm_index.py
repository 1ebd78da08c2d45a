"""An FM-index over whole numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

# Every position divisible by this is kept for locating.
SAMPLE_STEP = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the sorted length."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(np.append(0, np.diff(text[order]) != 0))
    step = 1
    while rank[order[-1]] < n - 1:
        key = rank * (n + 1)
        key[:n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
        step *= 2
    return order


class FMIndex:
    """Counts and positions of patterns in a text of symbols from 1 up; 0 may separate parts of the text."""

    def __init__(self, text: np.ndarray):
        text = np.append(text + 1, 0).astype(np.int64)  # the end is a symbol of its own, below the separator
        order = suffix_array(text)
        self.last = text[order - 1]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels: list[tuple[int, np.ndarray, int]] = []  # of the wavelet tree: bit, ones before each place, zeros
        rest = self.last
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (rest >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), int(len(ones) - ones.sum())))
            rest = rest[np.argsort(ones, kind="stable")]
        self.sampled = order % SAMPLE_STEP == 0
        self.before = np.cumsum(self.sampled) - self.sampled
        self.samples = order[self.sampled]

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place of the last column."""
        start = np.zeros(len(place), np.int64)
        for bit, ones, zeros in self.levels:
            right = (symbol >> bit) & 1 == 1
            start = np.where(right, zeros + ones[start], start - ones[start])
            place = np.where(right, zeros + ones[place], place - ones[place])
        return place - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of rows whose suffixes start with each pattern (one pattern per row of the input)."""
        patterns = patterns + 1
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last))
        live = np.flatnonzero((patterns < len(self.below) - 1).all(axis=1))
        high[np.setdiff1d(np.arange(len(patterns)), live)] = 0
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[live, column]
            low[live] = self.below[symbol] + self.rank(symbol, low[live])
            high[live] = self.below[symbol] + self.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: steps back through the text until a sampled one."""
        rows, steps, left = rows.copy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(left := left[~self.sampled[rows[left]]]):
            symbol = self.last[rows[left]]
            rows[left] = self.below[symbol] + self.rank(symbol, rows[left])
            steps[left] += 1
        return self.samples[self.before[rows]] + steps

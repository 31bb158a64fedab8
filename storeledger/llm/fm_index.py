"""An FM-index over whole numbers whose occurrence counts come from a wavelet matrix of packed bits."""

from __future__ import annotations

import numpy as np


class BitRank:
    """Bits in 64-bit words with a running count per word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts
        self.zeros = len(bits) - int(counts.sum())

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """Number of set bits before each of ``ends``."""
        word = ends >> 6
        low = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class FMIndex:
    """Counts how often short patterns occur in a sequence of numbers from 0 to ``alphabet`` - 1.

    The sequence must begin with a symbol that no pattern holds. Suffixes are
    sorted by their first ``depth`` symbols only, which is enough to search
    patterns of up to ``depth`` symbols. ``depth`` is a power of two.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int, depth: int = 8):
        size = len(symbols)
        rank, step = symbols.astype(np.int64), 1
        while step < depth:
            after = np.zeros(size, np.int64)
            after[:size - step] = rank[step:] + 1
            key = rank * (max(size, alphabet) + 2) + after
            order = np.argsort(key)
            ordered = key[order]
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
            step *= 2
        before = symbols[order - 1]
        self.size = size
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=alphabet))))
        self.levels: list[tuple[int, BitRank]] = []
        for shift in range(max(alphabet - 1, 1).bit_length() - 1, -1, -1):
            bit = (before >> shift) & 1
            self.levels.append((shift, BitRank(bit)))
            before = np.concatenate((before[bit == 0], before[bit == 1]))
        every = np.arange(alphabet)
        self.first = self._follow(every, np.zeros(alphabet, np.int64))

    def _follow(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.ones(ends)
            ends = np.where((symbols >> shift) & 1, bits.zeros + ones, ends - ones)
        return ends

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of patterns after one more symbol is put before each of them."""
        base = self.starts[symbols] - self.first[symbols]
        return base + self._follow(symbols, low), base + self._follow(symbols, high)

    def matched(self, patterns: np.ndarray, least: int = 2) -> np.ndarray:
        """How many symbols from the end of each pattern (a row) occur ``least`` times or more together."""
        length = np.zeros(len(patterns), np.int64)
        active = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for column in range(patterns.shape[1] - 1, -1, -1):
            low, high = self.extend(patterns[active, column], low, high)
            going = high - low >= least
            active, low, high = active[going], low[going], high[going]
            length[active] += 1
        return length

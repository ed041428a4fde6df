"""A compressed full-text index over word sequences, searched backwards for many texts at once.

The index is the Burrows-Wheeler transform of the words in a wavelet matrix: one
bit per word and level, with counts every 64 bits. Suffixes are ordered by their
first 64 words, which is exact for the passages looked for.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SORTED_DEPTH = 64


class _Bits:
    """Packed bits with the number of ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones
        self.zeros = len(bits) - int(ones.sum())

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & mask)


class PassageIndex:
    """Index of word sequences, each with the number of the text that owns it."""

    def __init__(self, sequences: Sequence[np.ndarray], owners: np.ndarray, window: int):
        if not 2 <= window <= SORTED_DEPTH:
            raise ValueError(f"passages of 2 to {SORTED_DEPTH} words can be searched")
        self.window = window
        sizes = np.array([len(s) + 1 for s in sequences])
        self.ends = np.cumsum(sizes) - 1
        words = np.concatenate([part for s in sequences for part in (s, np.zeros(1, s.dtype))])
        vocabulary, symbols = np.unique(words, return_inverse=True)
        symbols = symbols.astype(np.int64) + 1
        symbols[self.ends] = 0
        self.text = symbols
        order, same = self._sort_suffixes()
        self._build_matrix(symbols[order - 1], len(vocabulary) + 1)
        shorter = np.flatnonzero(~same(window - 1))
        self.wider = np.cumsum(~same(window - 1)) - 1
        self.wider_bounds = np.append(shorter, len(order))
        self.passage = np.cumsum(~same(window)) - 1
        self.earliest = np.minimum.reduceat(np.repeat(owners, sizes)[order], np.flatnonzero(~same(window)))

    def _sort_suffixes(self):
        """Order of the suffixes, and a test of which ones begin like the one before."""
        n = len(self.text)
        rank, half = self.text, None
        depth = 1
        while depth < SORTED_DEPTH:
            ahead = np.zeros(n, np.int64)
            ahead[:max(0, n - depth)] = rank[depth:] + 1
            key = rank * (n + 2) + ahead
            order = np.argsort(key, kind="stable")
            change = np.diff(key[order], prepend=-1) != 0
            half, rank = rank, np.empty(n, np.int64)
            rank[order] = np.cumsum(change) - 1
            depth *= 2

        def same(length: int) -> np.ndarray:
            # two overlapping halves cover the first ``length`` words
            part, size = (half, depth // 2) if length > depth // 2 else self._ranks(order, length)
            if size >= length:
                return part
            far = np.minimum(order + length - size, n - 1)
            equal = np.zeros(n, bool)
            equal[1:] = (part[order[1:]] == part[order[:-1]]) & (part[far[1:]] == part[far[:-1]])
            return equal

        return order, same

    def _ranks(self, order: np.ndarray, length: int) -> tuple[np.ndarray, int]:
        equal = np.zeros(len(order), bool)
        equal[1:] = True
        for k in range(length):
            word = self.text[np.minimum(order + k, len(order) - 1)]
            equal[1:] &= word[1:] == word[:-1]
        return equal, length

    def _build_matrix(self, column: np.ndarray, symbols: int) -> None:
        self.smaller = np.searchsorted(np.sort(column), np.arange(symbols))
        self.levels = []
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (column >> bit & 1).astype(bool)
            self.levels.append((bit, _Bits(ones)))
            column = np.concatenate([column[~ones], column[ones]])
        self.base = np.zeros(symbols, np.int64)
        self.base = self._follow(np.arange(symbols), np.zeros(symbols, np.int64))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place of the next ``symbol`` at or after each position, in the matrix's last order."""
        for bit, bits in self.levels:
            ones = bits.ones_before(at)
            at = np.where(symbol >> bit & 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Suffixes that begin with ``symbol`` followed by those of [low, high)."""
        start = self.smaller[symbol] - self.base[symbol]
        return start + self._follow(symbol, low), start + self._follow(symbol, high)

    def earliest_owners(self) -> np.ndarray:
        """For each word of the indexed text, the least owner of the passage that starts there.

        All sequences are read from their ends at once. A match grows by a word
        per step; at full length its last word is let go before the next step.
        Places where no passage starts hold -1.
        """
        found = np.full(len(self.text), -1, np.int64)
        length = np.diff(self.ends, prepend=-1) - 1
        order = np.argsort(-length, kind="stable")
        ends, length = self.ends[order], length[order]
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text))
        for step in range(1, int(length.max(initial=0)) + 1):
            live = int(np.searchsorted(-length, -step, side="right"))
            ends, low, high = ends[:live], low[:live], high[:live]
            if step > self.window:
                group = self.wider[low]
                low, high = self.wider_bounds[group], self.wider_bounds[group + 1]
            low, high = self.extend(self.text[ends - step], low, high)
            if step >= self.window:
                found[ends - step] = self.earliest[self.passage[low]]
        return found

"""A wavelet matrix: counts any symbol before any position of a sequence, in a few steps."""

from __future__ import annotations

import numpy as np


class _Bits:
    """Bits, with the number of ones before every 64th."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position of ``at``."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Symbols from 0 to ``2**depth - 1``; each level holds one of their bits, sorted by the bits above it."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.levels: list[tuple[int, _Bits, int]] = []
        for shift in reversed(range(depth)):
            ones = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, _Bits(ones), len(ones) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each position of ``at``."""
        first, last = np.zeros_like(at), at
        for shift, bits, zeros in self.levels:
            ones_first, ones_last = bits.rank(first), bits.rank(last)
            if symbol >> shift & 1:
                first, last = zeros + ones_first, zeros + ones_last
            else:
                first, last = first - ones_first, last - ones_last
        return last - first

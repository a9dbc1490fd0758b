"""A compact n-gram trie over numbered symbols, built and searched in numpy.

Level k lists the known n-grams of k symbols in order.  An entry is its context's
place in the level above, times the number of symbols, plus its last symbol, so
a level is one rising sequence, kept in Elias-Fano form: the low bits of every
entry packed side by side and the high bits in unary.  Finding a symbol after a
context is a search for the first entry not below that product and sum.  Each
entry has a smoothed log probability and the weight for backing off from it,
both as 16-bit steps.  All arrays are flat, so a level can be mapped from a file.
"""

from __future__ import annotations

import numpy as np

STEP = 1 / 4096  # of a quantised log10 value
CHUNK = 1 << 16

# For each byte: how many of its bits are zero, and where its zeros are (8 where there is none).
ZEROS = np.array([8 - b.bit_count() for b in range(256)], np.uint8)
ZERO_PLACE = np.array([([k for k in range(8) if not b >> k & 1] + [8] * 8)[:8] for b in range(256)])


class EliasFano:
    """A rising sequence of integers that answers where a value would stand."""

    def __init__(self, values: np.ndarray, universe: int):
        self.n = len(values)
        self.low_bits = max(0, int(np.log2(max(1, universe // max(1, self.n)))))
        low = values & ((1 << self.low_bits) - 1)
        bits = np.empty((self.n, self.low_bits), np.uint8)
        for k in range(self.low_bits):
            bits[:, k] = low >> k & 1
        self.low = np.concatenate([np.packbits(bits.reshape(-1), bitorder="little"), np.zeros(8, np.uint8)])
        unary = np.zeros(-(-(self.n + (universe >> self.low_bits) + 2) // 64) * 64, np.uint8)
        unary[(values >> self.low_bits) + np.arange(self.n)] = 1
        self.high = np.packbits(unary, bitorder="little")
        self.zeros = np.concatenate([[0], np.cumsum(64 - unary.reshape(-1, 64).sum(axis=1, dtype=np.int64))]).astype(np.uint32)

    def _before(self, high: np.ndarray) -> np.ndarray:
        """How many entries have high bits below ``high``: the ones before its zero in the unary part."""
        out = np.zeros(len(high), np.int64)
        some = np.flatnonzero(high > 0)
        for at in range(0, len(some), CHUNK):
            part = some[at : at + CHUNK]
            rank = high[part] - 1  # the zero that ends the bucket before
            block = np.searchsorted(self.zeros, rank, side="right") - 1
            left = rank - self.zeros[block]  # zeros to pass within the block
            octets = self.high.reshape(-1, 8)[block]
            passed = np.cumsum(ZEROS[octets], axis=1, dtype=np.uint8)
            octet, row = (passed > left[:, None]).argmax(axis=1), np.arange(len(part))
            left -= passed[row, octet] - ZEROS[octets[row, octet]].astype(np.int64)
            out[part] = block * 64 + octet * 8 + ZERO_PLACE[octets[row, octet], left] - rank
        return out

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.low_bits
        byte = bit >> 3
        word = np.zeros(len(at), np.int64)
        for k in range(6):
            word |= self.low[np.minimum(byte + k, len(self.low) - 1)].astype(np.int64) << (8 * k)
        return (word >> (bit & 7)) & ((1 << self.low_bits) - 1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1 if the sequence lacks it."""
        high, low = values >> self.low_bits, values & ((1 << self.low_bits) - 1)
        first, end = self._before(high), self._before(high + 1)
        stop = end.copy()
        while (open_ := first < end).any():
            middle = (first + end) // 2
            below = open_ & (self._low(middle) < low)
            first = np.where(below, middle + 1, first)
            end = np.where(open_ & ~below, middle, end)
        found = (first < stop) & (self._low(np.minimum(first, max(0, self.n - 1))) == low)
        return np.where(found, first, -1)


def _quantise(log10: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-log10 / STEP), 65535).astype(np.uint16)


class NgramTrie:
    """Smoothed probabilities of a symbol after up to ``len(grams)`` symbols.

    ``singles`` counts every symbol, and ``grams`` has for each higher order the
    packed n-grams (last symbol lowest, ``bits`` per symbol) in rising order with
    their counts.  An n-gram whose context is missing is left out.  Probabilities
    are interpolated with those of the next shorter context, each context giving
    way in proportion to its number of different successors.
    """

    def __init__(self, singles: np.ndarray, grams: list[tuple[np.ndarray, np.ndarray]], bits: int):
        self.bits, self.levels = bits, []
        total, kinds = singles.sum(), np.count_nonzero(singles)
        p = (singles + max(kinds, 1) / len(singles)) / (total + max(kinds, 1))
        self.first = _quantise(np.log10(p))
        above = np.arange(len(singles))
        for codes, count in grams:
            parent = np.searchsorted(above, codes >> bits)
            known = (parent < len(above)) & (above[np.minimum(parent, len(above) - 1)] == codes >> bits)
            codes, count, parent = codes[known], count[known], parent[known]
            k = len(self.levels) + 2
            suffix = codes & ((1 << bits * (k - 1)) - 1)
            at = np.minimum(np.searchsorted(above, suffix), len(above) - 1)
            shorter = np.where(above[at] == suffix, p[at], p.min(initial=1.0))
            total, kinds = np.bincount(parent, count, len(above)), np.bincount(parent, minlength=len(above))
            give_way = np.where(total > 0, kinds / np.maximum(1, total + kinds), 1.0)
            p = count / np.maximum(1, total + kinds)[parent] + give_way[parent] * shorter
            self.levels.append({"backoff": _quantise(np.log10(give_way)), "entries": EliasFano((parent << bits) + (codes & (1 << bits) - 1), len(above) << bits), "p": _quantise(np.log10(p))})
            above = codes

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of each row's last symbol after the ones before it (-1: none)."""
        rows, value = np.arange(len(grams)), self.first[grams[:, -1]] * -STEP
        for k, level in enumerate(self.levels, 2):
            rows = rows[grams[rows, -k] >= 0] if k <= grams.shape[1] else rows[:0]
            node = grams[rows, -k]
            for depth in range(k - 1):
                context = node
                place = (context << self.bits) + grams[rows, depth + 1 - k]
                if depth < k - 2:
                    node = self.levels[depth]["entries"].find(np.maximum(place, 0))
                    rows, node = rows[node >= 0], node[node >= 0]
            node = level["entries"].find(place) if len(rows) else rows
            value[rows] = np.where(node >= 0, level["p"][node] * -STEP, value[rows] - level["backoff"][context] * STEP)
        return value

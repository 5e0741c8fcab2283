"""A succinct full-text index over integer symbols, searched backwards for many places at once.

The Burrows-Wheeler transform of the symbols is held in a wavelet matrix: one packed bit
vector for each bit of a symbol, with a running count for every 64 bits. That takes about
1.5 bits for each bit of a symbol, where a table of all positions would take 64 for each.
Suffixes are sorted by as many symbols as a search will compare, no further.
"""

from __future__ import annotations

import numpy as np


def _bounded_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions sorted by the `depth` symbols (or more) that follow; the end counts as smallest."""
    rank, reach = symbols.astype(np.int64), 1
    while reach < depth:
        after = np.zeros(len(rank), np.int64)
        after[:-reach] = rank[reach:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key)
        new = np.empty(len(key), np.int64)
        new[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        rank, reach = new, 2 * reach
    return np.argsort(rank)


class FmIndex:
    """Index of `symbols`, integers from 0 up, for patterns of at most `depth` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int):
        # a 0 that is found nowhere else ends the text, so that no pattern runs from its end to its start
        self.symbols, self.depth = np.append(symbols.astype(np.int64) + 1, 0), depth
        self.order = _bounded_order(self.symbols, depth).astype(np.int32 if len(symbols) < 2**31 - 1 else np.int64)
        row = self.symbols[self.order - 1]
        kinds = int(self.symbols.max(initial=0)) + 1
        self.first = np.concatenate(([0], np.cumsum(np.bincount(self.symbols, minlength=kinds))))
        self.levels = []
        for bit in range(max(kinds - 1, 1).bit_length() - 1, -1, -1):
            ones = (row >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]))
            self.levels.append((bit, packed, before.astype(self.order.dtype), len(ones) - int(ones.sum())))
            row = np.concatenate((row[~ones], row[ones]))
        every = np.arange(kinds)
        self.shift = self.first[:-1] - self._descend(every, np.zeros(kinds, np.int64))

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the rows before `row` that hold `symbol` end in the last level."""
        for bit, packed, before, zeros in self.levels:
            word = row >> 6
            below = (np.uint64(1) << (row & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & below)
            row = np.where(symbol >> bit & 1, zeros + ones, row - ones)
        return row

    def match(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of the indexed symbols: for each end position (inclusive), how many symbols up
        to it, `depth` at most, also stand elsewhere, and the rows (low, high) of all places that share them.

        Where not even the last symbol stands elsewhere, the length is 0 and the only row is its own.
        """
        symbol = self.symbols[ends]
        low, high = self.first[symbol], self.first[symbol + 1]
        length = np.zeros(len(ends), np.int64)
        open_, at = np.arange(len(ends)), 1
        while True:
            open_ = open_[high[open_] - low[open_] > 1]
            length[open_] = at
            if at == self.depth or not len(open_):
                return length, low, high
            open_ = open_[ends[open_] >= at]
            symbol = self.symbols[ends[open_] - at]
            low[open_] = self.shift[symbol] + self._descend(symbol, low[open_])
            high[open_] = self.shift[symbol] + self._descend(symbol, high[open_])
            at += 1

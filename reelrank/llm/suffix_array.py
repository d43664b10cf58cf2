"""Suffix arrays and longest common prefixes of many short texts, in numpy."""

from __future__ import annotations

import numpy as np

_WIDTH = 4  # symbols that are packed for the first sort


class Suffixes:
    """All suffixes of some texts in order; none reaches into the next text.

    `order` holds the suffixes' positions in the joined texts, each text followed by a
    symbol of its own. `starts` holds where each text begins. `before` and `shared` are by
    position: the suffix before this one in order (-1 for the first) and the length of
    their common prefix.
    """

    def __init__(self, texts: list[bytes]):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self.sizes = sizes
        symbols = np.empty(int(sizes.sum()) + len(texts), np.int64)
        ends = self.starts + sizes
        inside = np.ones(len(symbols), bool)
        inside[ends] = False
        symbols[inside] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + len(texts)
        symbols[ends] = np.arange(len(texts))
        self._symbols = symbols
        self._packed = self._pack(symbols, int(len(texts) + 256).bit_length())
        self.order = self._sort()
        self._prefixes()

    @staticmethod
    def _pack(symbols: np.ndarray, bits: int) -> np.ndarray:
        """The next `_WIDTH` symbols of every position as one number."""
        if bits * _WIDTH > 63:
            raise ValueError("too many texts for one suffix array")
        padded = np.concatenate((symbols, np.zeros(_WIDTH - 1, np.int64)))
        packed = np.zeros(len(symbols), np.int64)
        for k in range(_WIDTH):
            packed = (packed << bits) | padded[k:k + len(symbols)]
        return packed

    def _sort(self) -> np.ndarray:
        """Larsson and Sadakane's refinement: groups that share a prefix are sorted by the rank of what follows
        it, which doubles the prefix; groups of one are done and left out."""
        n = len(self._packed)
        order = np.argsort(self._packed)
        rank = np.empty(n + 1, np.int64)
        rank[n] = -1
        key = self._packed[order]
        places = np.arange(n)  # of the open suffixes in `order`
        length = _WIDTH
        while True:
            first = np.ones(len(places), bool)
            first[1:] = key[1:] != key[:-1]
            heads = np.maximum.accumulate(np.where(first, places, 0))
            rank[order[places]] = heads
            alone = first.copy()
            alone[:-1] &= first[1:]
            places = places[~alone]
            if not len(places):
                return order
            open_ = order[places]
            key = rank[open_] * (n + 1) + rank[np.minimum(open_ + length, n)] + 1
            by_key = np.argsort(key)
            order[places] = open_[by_key]
            key = key[by_key]
            length *= 2

    def _prefixes(self) -> None:
        """Kasai's rule: from one position to the next, the prefix shared with the suffix before gets shorter by one at most.

        It gets shorter by exactly one where both suffixes follow the same symbol, so only the other positions are compared.
        """
        n, symbols = len(self.order), self._symbols
        self.before = np.empty(n, np.int64)
        self.before[self.order[1:]] = self.order[:-1]
        if n:
            self.before[self.order[0]] = -1
        at = np.arange(n)
        compared = (at == 0) | (self.before <= 0)
        compared[1:] |= symbols[at[1:] - 1] != symbols[self.before[1:] - 1]
        compared = np.flatnonzero(compared)
        shared = np.zeros(len(compared), np.int64)
        open_ = np.flatnonzero(self.before[compared] >= 0)
        while len(open_):  # a whole packed number at a time
            a, b = compared[open_] + shared[open_], self.before[compared[open_]] + shared[open_]
            inside = np.maximum(a, b) < n
            open_, a, b = open_[inside], a[inside], b[inside]
            open_ = open_[self._packed[a] == self._packed[b]]
            shared[open_] += _WIDTH
        for _ in range(_WIDTH - 1):
            a, b = compared + shared, self.before[compared] + shared
            same = (self.before[compared] >= 0) & (np.maximum(a, b) < n)
            same[same] = symbols[a[same]] == symbols[b[same]]
            # Once a symbol differs it differs in every further turn too.
            shared[same] += 1
        last = np.cumsum(np.isin(at, compared, assume_unique=True)) - 1
        self.shared = compared[last] + shared[last] - at if n else np.zeros(0, np.int64)

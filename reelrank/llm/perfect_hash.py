"""Minimal perfect hashing with stored keys: a place for every key of a fixed set, without gaps, and none for other keys.

Keys are placed in levels. On each level every open key picks a bit; keys that
are alone on theirs stay, the others go on to the next level. A key's place is
the number of set bits before its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash


def digests(keys: list[bytes]) -> np.ndarray:
    """128 bits for every key, as two columns."""
    joined = b"".join(map(xxhash.xxh3_128_digest, keys))
    return np.frombuffer(joined, ">u8").astype(np.uint64).reshape(-1, 2)


def _bits(digest: np.ndarray, level: int, size: int) -> np.ndarray:
    x = digest[:, 0] + np.uint64(2 * level + 1) * digest[:, 1]
    return (x ^ (x >> np.uint64(32))) % np.uint64(size)


class PerfectHash(NamedTuple):
    sizes: np.ndarray  # bits of each level
    words: np.ndarray  # the bits of all levels, 64 in a number, every level from a new number on
    before: np.ndarray  # set bits before each number

    def places(self, digest: np.ndarray) -> np.ndarray:
        """Place of every key, -1 for some that are not in the set; the rest of those get any place."""
        out = np.full(len(digest), -1, np.int64)
        open_, base = np.arange(len(digest)), 0
        for level, size in enumerate(self.sizes.tolist()):
            bit = _bits(digest[open_], level, size)
            word = base + (bit >> np.uint64(6)).astype(np.int64)
            mask = np.uint64(1) << (bit & np.uint64(63))
            hit = self.words[word] & mask != 0
            out[open_[hit]] = (self.before[word] + np.bitwise_count(self.words[word] & (mask - np.uint64(1))))[hit]
            open_ = open_[~hit]
            base += -(-size // 64)
        return out


def build(digest: np.ndarray, room: float = 1.5) -> PerfectHash:
    """A perfect hash of distinct keys, with `room` bits a key on every level."""
    sizes, levels, open_ = [], [], digest
    while len(open_):
        size = max(64, int(room * len(open_)))
        bit = _bits(open_, len(sizes), size)
        alone = np.bincount(bit.astype(np.int64), minlength=-(-size // 64) * 64) == 1
        sizes.append(size)
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        open_ = open_[~alone[bit.astype(np.int64)]]
    words = np.concatenate(levels) if levels else np.empty(0, np.uint64)
    before = np.cumsum(np.bitwise_count(words), dtype=np.int64)
    return PerfectHash(np.array(sizes, np.int64), words, np.concatenate(([0], before[:-1])).astype(np.int64))

"""Word shingles as hashed sets.

Words are runs of anything but ASCII white space, with A-Z in lower case. A
text's set holds a 64-bit hash of every run of `width` consecutive words; a
shorter text is one shingle of all its words; a text without words has an
empty set.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that makes the hash depend on word order


def _scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Distinct shingle hashes of a text, as ascending signed 64-bit integers."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    count = len(words) - span + 1
    mixed = np.full(count, span, np.uint64)
    for k in range(span):
        mixed = _scramble(mixed * _STEP + hashes[k:k + count])
    return np.unique(mixed.view(np.int64))


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a and b| >= percent * |a or b|, in whole numbers; false for empty sets."""
    small, large = sorted((len(a), len(b)))
    if not small or 100 * small < percent * large:
        return False
    both = np.concatenate((a, b))
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (small + large - shared)

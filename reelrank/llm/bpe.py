"""Byte-pair encoding and decoding with a public vocabulary file.

The words of a batch are encoded together. Each word is a row of parts and,
beside it, a row with the rank of merging each part with its right neighbour.
Step by step the smallest rank of every row is looked up, its boundary deleted
and the two ranks next to it refreshed, until no row has a rank left; rows stay
contiguous as they shrink. Words over `SHORT` bytes use a heap of the same ranks
instead, since rescanning would cost the square of their length.

The file is a `tokenizers` JSON file of a BPE model that lower-cases, drops
white space and marks word ends. No token spans white space, so each
space-separated chunk is encoded once and remembered, as packed 32-bit ids.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT = 40
_NEVER = np.iinfo(np.int32).max
# str.split() also breaks at the control characters 0x1c to 0x1f, which the vocabulary counts as symbols.
_SPACE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
_CONTROL = regex.compile(r"[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a word-end BPE vocabulary."""

    def __init__(self, path: str, remembered: int = 200_000):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        model = stored["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        named = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self.tokens = np.array([named.get(i) for i in range(max(named) + 1)], object)
        split = next(p for p in stored["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int32)
        self.last = np.array([ids[c + end] for c in letters], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.pad = len(self.tokens)
        pairs = np.array([ids[a] * (self.pad + 1) + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.rank = pairs[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)  # by rank
        # No chunk of text holds a line end, so special tokens are remembered behind one.
        self.marked = {"\n" + t: np.int32(i).tobytes() for t, i in self.special.items()}
        self.known: dict[str, bytes] = dict(self.marked)
        self.remembered = remembered

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) * (self.pad + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[at], _NEVER)

    def _short(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of 1 to SHORT bytes, all merged side by side."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        inside = np.arange(sizes.max()) < sizes[:, None]
        parts = np.full(inside.shape, self.pad, np.int32)
        data = np.frombuffer(b"".join(words), np.uint8)
        parts[inside] = self.inner[data]
        rows = np.arange(len(words))
        parts[rows, sizes - 1] = self.last[data[np.cumsum(sizes) - 1]]
        ranks = np.full(parts.shape, _NEVER, np.int32)
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        out = [b""] * len(words)
        while len(rows):
            at = ranks.argmin(axis=1)
            here = np.arange(len(rows))
            least = ranks[here, at]
            done = least == _NEVER
            if done.any():
                ended = parts[done]
                flat, ends = ended[ended != self.pad].tobytes(), np.cumsum(4 * (ended != self.pad).sum(axis=1)).tolist()
                for row, a, b in zip(rows[done].tolist(), [0, *ends], ends):
                    out[row] = flat[a:b]
                rows, parts, ranks, at, least = (x[~done] for x in (rows, parts, ranks, at, least))
                here = np.arange(len(rows))
                if not len(rows):
                    break
            parts[here, at] = self.merged[least]
            stay = np.ones(parts.shape, bool)
            stay[here, at + 1] = False
            parts = parts[stay].reshape(len(rows), -1)
            stay[here, at + 1] = True
            stay[here, at] = False
            ranks = ranks[stay].reshape(len(rows), -1)
            width = parts.shape[1]
            follower = np.where(at + 1 < width, parts[here, np.minimum(at + 1, width - 1)], self.pad)
            ranks[here, at] = self._ranks(parts[here, at], follower)
            some = here[at > 0]
            before = at[some] - 1
            ranks[some, before] = self._ranks(parts[some, before], parts[some, before + 1])
        return out

    def _long(self, word: bytes) -> bytes:
        """Ids of one word of any length, by a heap of ranks over linked parts."""
        data = np.frombuffer(word, np.uint8)
        part = self.inner[data]
        part[-1] = self.last[data[-1]]
        ranks = self._ranks(part[:-1], part[1:]).tolist()
        part = part.tolist()
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        heap = [(r, k, part[k], part[k + 1]) for k, r in enumerate(ranks) if r != _NEVER]
        heapq.heapify(heap)

        def offer(a: int, b: int) -> None:
            pair = part[a] * (self.pad + 1) + part[b]
            at = int(np.searchsorted(self.pairs, pair))
            if at < len(self.pairs) and self.pairs[at] == pair:
                heapq.heappush(heap, (int(self.rank[at]), a, part[a], part[b]))

        while heap:
            rank, a, left, right = heapq.heappop(heap)
            b = after[a]
            if part[a] != left or b >= len(part) or part[b] != right:
                continue  # one of the two has been merged since
            part[a], part[b] = int(self.merged[rank]), -1
            after[a] = after[b]
            if after[a] < len(part):
                before[after[a]] = a
                offer(a, after[a])
            if before[a] >= 0:
                offer(before[a], a)
        return np.array([p for p in part if p >= 0], np.int32).tobytes()

    def _learn(self, chunks: set[str]) -> None:
        """Encode chunks that are not remembered."""
        words = {c: [c] if c.isalpha() else self.words.findall(c) for c in chunks}
        need = list({w for found in words.values() for w in found})
        data = [w.encode("utf-8", "surrogatepass") for w in need]
        # Words of like length share a block, which keeps rows dense and blocks small.
        order = sorted(range(len(need)), key=list(map(len, data)).__getitem__)
        ids = {need[k]: self._long(data[k]) for k in order if len(data[k]) > SHORT}
        order = order[:len(order) - len(ids)]
        for at in range(0, len(order), 4096):
            block = order[at:at + 4096]
            ids |= zip((need[k] for k in block), self._short([data[k] for k in block]))
        self.known |= {c: b"".join(map(ids.__getitem__, f)) for c, f in words.items()}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of whole texts; none for a null or empty one."""
        split: list[list[str]] = []
        for text in texts:
            chunks: list[str] = []
            # Special tokens count as written; what lies between them is normalised on its own.
            for k, part in enumerate(self.marks.split(text) if text and "<|" in text else [text or ""]):
                if k % 2:
                    chunks.append("\n" + part)
                    continue
                # Letter by letter, capital sigma has one lower-case form wherever it stands.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                chunks += _SPACE.split(plain) if _CONTROL.search(plain) else plain.split()
            split.append(chunks)
        if len(self.known) > self.remembered:
            self.known = dict(self.marked)
        self._learn({c for chunks in split for c in chunks if c not in self.known})
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32) for chunks in split]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """Tokens as the vocabulary spells them, joined by spaces; special tokens stay."""
        return " ".join(self.tokens[np.asarray(ids, np.int64)].tolist())


@functools.lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The vocabulary at `path`, read once per Python process."""
    return WordBpe(path)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


def _encoded(texts: Iterator[pa.Array], known: WordBpe) -> Iterator[list[np.ndarray]]:
    # Few texts at a time, so that neither a batch nor its tokens are held as Python objects whole.
    for batch in texts:
        for at in range(0, len(batch), 256):
            yield known.encode(batch.slice(at, 256).to_pylist())


def encode(text: str | Column, path: str) -> Column:
    """Token ids (array<int>) of whole texts; null and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_lists, _encoded(texts, load(path)))

    return ids(text)


def encode_and_decode(text: str | Column, path: str) -> Column:
    """Struct of `ids`, as `encode` gives them, and `decoded`, the text that `decode` makes of these ids.

    One Python process does both, so a task holds one copy of the vocabulary
    and the ids are not sent back to Python.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = load(path)
        for ids in _encoded(texts, known):
            yield pa.StructArray.from_arrays([_lists(ids), pa.array(map(known.decode, ids), pa.string())], ["ids", "decoded"])

    return both(text)


def decode(ids: str | Column, path: str) -> Column:
    """Text of token ids; null gives null, and an id outside the vocabulary is an error."""

    @F.arrow_udf("string")
    def text(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in lists:
            # A null list has no values here, so every list starts where the one before it ends.
            ends = np.cumsum(pc.list_value_length(batch).fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            flat, known = batch.flatten().to_numpy(zero_copy_only=False), load(path)
            texts = [known.decode(flat[a:b]) for a, b in zip([0, *ends], ends)]
            yield pa.array(texts, pa.string(), mask=batch.is_null().to_numpy(zero_copy_only=False))

    return text(ids)

"""Packing of tokenised documents into fixed windows by minimum bin slack.

A document's full windows are sequences of their own. What is left of it, less
than a window, joins a pool, and each further sequence is filled from the pool's
lengths: the longest one first, then the multiset of lengths that comes closest
to the capacity, found by subset sums in a bit set and traced back to counts.
If the best multiset leaves a gap, one more document is cut to fill it. The last
window of a pool ends in pieces of power-of-two length, which need no padding.

Every partition packs its own documents from a bounded pool, so there is no
shuffle, and a lost task is repeated alone.
"""

from __future__ import annotations

import functools
import json
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.bpe import byte_letters

PIECE = "id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
# Apostrophe endings, letters, digits, symbols and white space, as byte-level vocabularies of this family split text.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE vocabulary in a `tokenizers` JSON file."""
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    byte = {c: b for b, c in enumerate(byte_letters())}
    ranks = {bytes(map(byte.__getitem__, t)): i for t, i in stored["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum is as close to `capacity` as possible, not over it.

    Bit s of `reached` is set when some multiset of the lengths seen so far sums to s.
    """
    mask = (1 << (capacity + 1)) - 1
    reached = 1
    steps: list[tuple[int, int]] = []  # a length, and the sums reached before one more of it
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        for _ in range(min(counts[length], capacity // length)):
            wider = (reached | reached << length) & mask
            if wider == reached:
                break
            steps.append((length, reached))
            reached = wider
            if reached >> capacity & 1:
                break
        if reached >> capacity & 1:
            break
    left, taken = reached.bit_length() - 1, defaultdict(int)
    for length, before in reversed(steps):
        if not before >> left & 1:
            taken[length] += 1
            left -= length
    return taken


class _Packer:
    def __init__(self, window: int, first_sequence: int):
        self.window = window
        self.sequence = first_sequence
        self.pool: dict[int, deque] = defaultdict(deque)  # by length: (id, start, tokens, doc_tokens)
        self.size = 0
        self.rows: list[tuple] = []

    def _sequence(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, tokens, total in pieces:
            self.rows.append((doc, start, len(tokens), tokens.astype("<u4").tobytes(), total, self.sequence, offset))
            offset += len(tokens)
        self.sequence += 1

    def _keep(self, doc, start: int, tokens: np.ndarray, total: int) -> None:
        self.pool[len(tokens)].append((doc, start, tokens, total))
        self.size += 1

    def _take(self, length: int) -> tuple:
        queue = self.pool[length]
        piece = queue.popleft()
        if not queue:
            del self.pool[length]
        self.size -= 1
        return piece

    def add(self, doc, tokens: np.ndarray) -> None:
        whole = len(tokens) - len(tokens) % self.window
        for at in range(0, whole, self.window):
            self._sequence([(doc, at, tokens[at:at + self.window], len(tokens))])
        if whole < len(tokens):
            self._keep(doc, whole, tokens[whole:], len(tokens))

    def pack(self, leave: int) -> None:
        """Fill sequences until at most `leave` pieces remain in the pool."""
        while self.size > leave:
            pieces = [self._take(max(self.pool))]
            gap = self.window - len(pieces[0][2])
            for length, times in closest_fill({n: len(q) for n, q in self.pool.items()}, gap).items():
                pieces += [self._take(length) for _ in range(times)]
                gap -= length * times
            if gap and self.pool:
                doc, start, tokens, total = self._take(max(self.pool))
                pieces.append((doc, start, tokens[:gap], total))
                self._keep(doc, start + gap, tokens[gap:], total)
                gap = 0
            if gap:
                self._split_last(pieces)
            else:
                self._sequence(pieces)

    def _split_last(self, pieces: list[tuple]) -> None:
        """Deal the pieces of an unfilled window over sequences of power-of-two length."""
        left = sum(len(p[2]) for p in pieces)
        while left:
            room, now = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc, start, tokens, total = pieces.pop(0)
                now.append((doc, start, tokens[:room], total))
                if len(tokens) > room:
                    pieces.insert(0, (doc, start + room, tokens[room:], total))
                room -= min(room, len(tokens))
            self._sequence(now)


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", window: int = 1024,
                   end_id: int = 0, pool: int = 2048) -> DataFrame:
    """Every document's tokens, followed by `end_id`, packed into sequences of at most `window` tokens.

    Returns one row per piece: `id`, `start` (the document's tokens before
    it), `length`, `tokens` (little-endian unsigned 32-bit ids), `doc_tokens`,
    `sequence_id` and `offset` in the sequence. Each token lies in exactly one
    piece. At most `pool` unfinished documents wait in memory per task.

    A null or empty text is the end token alone. Rows are packed one by one, so
    repeated rows and null ids appear as often as they come.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(vocabulary)
        packer = _Packer(window, TaskContext.get().partitionId() << 40)
        last = np.array([end_id], np.uint32)

        def taken() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [[]] * 7
            packer.rows = []
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              [f.split()[0] for f in PIECE.split(", ")])

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                packer.add(doc.as_py(), np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), last))
                if packer.size >= 2 * pool:
                    packer.pack(pool)
                if len(packer.rows) >= 4096:
                    yield taken()
        packer.pack(0)
        yield taken()

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, PIECE)

"""Removal of repeated byte strings, against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from reelrank.llm import queries
from reelrank.llm.repeated_bytes import remove_repeated_bytes
from reelrank.llm.suffix_array import Suffixes

SAMPLES = os.environ["TEST_DATA_DIR"]


def expected(docs, window: int) -> Counter:
    texts = [(i, (t or "").encode()) for i, t in docs]
    copies = Counter(t[k:k + window] for _, t in texts for k in range(len(t) - window + 1))
    out = Counter()
    for i, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - window + 1):
            if copies[text[k:k + window]] > 1:
                gone[k:k + window] = b"\1" * window
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[i, len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)] += 1
    return out


def test_suffixes_are_sorted_and_prefixes_measured():
    draw = random.Random(1)
    for trial in range(100):
        texts = ["".join(draw.choices("ab" if trial % 2 else "abcdef", k=draw.randrange(30))).encode() * draw.choice([1, 3])
                 for _ in range(draw.randrange(8))]
        found = Suffixes(texts)
        symbols = [s for k, t in enumerate(texts) for s in [*(b + len(texts) for b in t), k]]
        order = sorted(range(len(symbols)), key=lambda i: symbols[i:])
        assert found.order.tolist() == order
        for a, b in zip(order, order[1:]):
            assert found.before[b] == a and found.shared[b] == len(os.path.commonprefix([symbols[a:], symbols[b:]]))


@pytest.mark.parametrize("shard_blocks", [4096, 4])
def test_all_copies_of_long_strings_go(spark, shard_blocks):
    draw = random.Random(2)
    text = lambda n: "".join(draw.choices("abcdé 日", k=n))
    passage, edge = text(70), text(45)
    docs = [(k, text(draw.randrange(90)) + passage[draw.randrange(30):] + text(draw.randrange(90))) for k in range(60)]
    docs += [(100 + k, text(30) + edge[:draw.randrange(30, 45)] + text(30)) for k in range(40)]
    docs += [(200, "ab" * 400), (201, "ba" * 300), (202, "x" * 59), (203, "x" * 61), (204, None), (205, ""), (206, text(3000) * 2), (207, docs[0][1])]
    docs += [docs[1], (None, docs[2][1]), (None, text(99)), (0, text(99))]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, key string")
    got = remove_repeated_bytes(table, window=60, gram=30, shard_blocks=shard_blocks)
    assert Counter((*r[:4], bytes(r[4])) for r in got.collect()) == expected(docs, 60)
    assert remove_repeated_bytes(table.limit(0)).count() == 0


def test_texts_longer_than_a_chunk_lose_no_copy(spark):
    draw = random.Random(3)
    copy = "".join(draw.choices("abcdefgh", k=900))
    long = "".join(draw.choices("abcdefgh", k=(1 << 20) + 5000))
    at = (1 << 20) - 450  # the copy lies across the end of the first chunk
    docs = spark.createDataFrame([(1, long[:at] + copy + long[at:]), (2, copy)], "doc_id long, text string")
    rows = {r.id: r for r in remove_repeated_bytes(docs).collect()}
    assert rows[1].n_removed >= 900 and bytes(rows[1].kept).decode() in long and rows[2].kept == b""


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_repeated_strings_of_whole_tables(spark, sample):
    docs = [tuple(r) for r in spark.read.parquet(f"{SAMPLES}/{sample}/documents.parquet").select("doc_id", "text").collect()]
    got = queries.repeated_strings(spark, f"{SAMPLES}/{sample}")
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    want = Counter()
    for (*row, kept), n in expected(docs, 400).items():
        want[*row, hashlib.sha256(kept).hexdigest()] += n
    assert Counter(tuple(r) for r in got.collect()) == want

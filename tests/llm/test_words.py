"""Differences between sources and ranked search, against plain Python versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import perfect_hash, queries, ranked_search, source_divergence
from reelrank.llm.terms import LETTERS, words

SAMPLES = os.environ["TEST_DATA_DIR"]
LETTER_RUN = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def find(pattern: re.Pattern, text: str | None) -> Counter:
    return Counter(pattern.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def expected_divergence(docs, least_docs=30, top=50) -> set:
    held, groups = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in docs:
        found = find(LETTER_RUN, text)
        held[lang or ""].update(found.keys())
        groups[lang or ""][source or ""].update(found)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, usual = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            marks = [(usual[t] - own[s][t], t.encode()) for t in kept if sources[s][t] and own[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)}
    return out


def expected_ranking(items, docs, top=10) -> set:
    docs = [(i, found) for i, text in docs if (found := find(WORD, text))]
    total, held = sum(sum(c.values()) for _, c in docs), Counter(t for _, c in docs for t in c)
    weight = {t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1))) for t, n in held.items()}
    out = set()
    for item, text in items:
        scores = []
        for i, found in docs:
            m = 25 + 75 * sum(found.values()) * len(docs) // total
            score = sum(n * weight[t] * (10**9 * found[t] // (1000 * found[t] + 8 * m)) for t, n in find(WORD, text).items() if t in found)
            if score:
                scores.append((-score, i))
        out |= {(item, k, i, -score) for k, (score, i) in enumerate(sorted(scores)[:top], 1)}
    return out


def test_words_equal_the_pattern():
    draw = random.Random(1)
    texts = ["".join(draw.choices("aZé9 _\n日\x00", k=draw.randrange(12))) for _ in range(500)] + ["", None, "ab"]
    got = defaultdict(list)
    for part in words(pa.array(texts).slice(3), LETTERS, slice_bytes=40):
        for row, word in zip(part.rows, part.words.to_pylist()):
            got[part.first + int(row) + 3].append(word.decode())
    for k, text in enumerate(texts[3:], 3):
        assert Counter(got[k]) == find(LETTER_RUN, text)


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_a_perfect_hash_gives_every_key_a_place_of_its_own(size):
    digest = perfect_hash.digests([str(k).encode() for k in range(size)])
    places = perfect_hash.build(digest).places(digest)
    assert np.array_equal(np.sort(places), np.arange(size))


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_source_differences_of_whole_tables(spark, sample):
    docs = spark.read.parquet(f"{SAMPLES}/{sample}/documents.parquet").select("lang", "source", "text").collect()
    got = queries.source_differences(spark, f"{SAMPLES}/{sample}")
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected_divergence(docs)


def test_source_differences_in_many_passes_and_of_odd_rows(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["en", None]), draw.choice(["a", "b", None]), " ".join(draw.choices(["Tea", "tea", "éa", "x1y", "wood", "ash"], k=9)), k)
            for k in range(200)]
    rows += [("de", "a", None, 1), ("de", "b", "", 2), ("fr", "z", "alone " * 50_000, 3)] + rows[:5]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, count int")
    got = source_divergence.source_divergence(docs, shard_terms=2, pass_bytes=30, most_slots=2)
    assert {tuple(r) for r in got.collect()} == expected_divergence([r[:3] for r in rows])
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_ranked_search_of_whole_tables(spark, sample):
    table = lambda name, *columns: spark.read.parquet(f"{SAMPLES}/{sample}/{name}.parquet").select(*columns).collect()
    got = queries.benchmark_matches(spark, f"{SAMPLES}/{sample}")
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected_ranking(table("benchmark", "item_id", "text"), table("documents", "doc_id", "text"))


def test_ranked_search_with_small_buckets_ties_and_odd_rows(spark):
    draw = random.Random(4)
    names = [f"w{k}" for k in range(60)]
    docs = [(k, " ".join(draw.choices(names, [1 / (1 + i) for i in range(60)], k=draw.randrange(1, 90)))) for k in range(900)]
    docs += [(1000 + k, docs[7][1]) for k in range(30)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "w59 " * 40_000)]
    items = [(k, " ".join(draw.sample(names, 8))) for k in range(20)] + [(20, docs[7][1]), (21, None), (22, ""), (23, "unknown"), (24, "W3 w3 w3")]
    asked = spark.createDataFrame([(*i, 1) for i in [*items, items[0]]], "item_id long, text string, score int")
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, id int").repartition(3)
    for block in (1 << 20, 60):
        got = ranked_search.ranked_search(asked, table, bucket=16, block_chars=block)
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == expected_ranking(items, docs)
    assert ranked_search.ranked_search(asked, table.limit(0)).count() == 0
    assert ranked_search.ranked_search(asked.limit(0), table).count() == 0

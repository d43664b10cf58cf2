"""Cutting of repeated sentences, against a plain version over all runs. All texts are made up for the tests."""

from __future__ import annotations

import random

from reelrank.llm.repeated_spans import Parts, remove_repeated_spans


def expected(docs: dict[int, str]) -> dict[int, int]:
    """Removed sentences per document: those in any run of sentences that came up before, by id and place."""
    seen, out = set(), {}
    for i in sorted(docs):
        parts = Parts(docs[i], 16)
        words = docs[i].split()
        gone = set()
        for a, b, _ in zip(*parts.runs(3, 16, 16)):
            run = tuple(words[parts.bounds[a]:parts.bounds[b]])
            if run in seen:
                gone.update(range(a, b))
            seen.add(run)
        out[i] = len(gone)
    return out


def test_repeated_runs_equal_a_plain_search(spark):
    draw = random.Random(8)
    sentence = lambda: " ".join("".join(draw.choices("abcdefg", k=4)) for _ in range(draw.randrange(3, 30))) + draw.choice(".!?\n")
    pool = [sentence() for _ in range(60)]
    docs = {}
    for i in range(150):
        text = [sentence() for _ in range(draw.randrange(6))]
        for _ in range(draw.randrange(4)):
            at = draw.randrange(50)
            text += pool[at:at + draw.randrange(1, 8)] + [sentence()]
        docs[i] = " ".join(text)
    got = remove_repeated_spans(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), removed_col="n").collect()
    want = expected(docs)
    assert sum(want.values()) > 200
    assert {r.doc_id: r.n for r in got} == want
    assert all(r.text == docs[r.doc_id] for r in got if not r.n)
    assert all(len(Parts(docs[r.doc_id], 16).weights) >= r.n for r in got)

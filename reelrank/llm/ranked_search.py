"""The best documents for each query by an inner product of impacts, with buckets by vector length.

Words are runs of letters and digits. With N documents that hold a word, L words
in them all, n words in a document, df documents holding a term and tf its
occurrences in one, a term weighs `w = floor(1000 * ln((2N + 2) / (2df + 1)))` and
adds `w * (1000000000 * tf div (1000 * tf + 8 * m))` each time the query holds it,
where `m = 25 + 75 * n * N div L`.

1. One pass over the texts keeps, per document, the counts of the queries' terms.
2. The counts become impact vectors. Each task sorts its own by length, longest
   first, and reads them in buckets.
3. A query is done with a task once its length times the bucket's greatest length
   is below its tenth best score so far (Cauchy-Schwarz): all later ones are shorter.
4. Within a bucket, only the query's heaviest coordinates are multiplied out; the
   rest is bounded by the lengths that remain. Documents that could still get into
   the list are scored exactly, in whole numbers.

No vector is shuffled. A task returns its best `top` per query, and these are merged.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.terms import LETTERS_AND_DIGITS, ranges, words
from reelrank.sources.tables import materialize

_SLACK = 1 + 1e-9  # bounds are rounded, scores are not


class Query(NamedTuple):
    """A query as a vector: terms by number, heaviest coordinate first."""

    id: int | None
    terms: np.ndarray
    counts: np.ndarray
    coordinates: np.ndarray
    focus: int  # so many coordinates are multiplied out before documents are dropped


def _counts(docs: DataFrame, id_col: str, text_col: str, vocabulary: pa.Array) -> DataFrame:
    """Per document with words: number of words, and the vocabulary's terms in it with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(1), LETTERS_AND_DIGITS):
                n = np.bincount(part.rows, minlength=part.count)
                term = pc.index_in(part.words, vocabulary)
                known = term.is_valid().to_numpy(zero_copy_only=False)
                pairs = part.rows[known] * len(vocabulary) + term.drop_null().to_numpy()
                pairs, times = np.unique(pairs, return_counts=True)
                rows, terms = np.divmod(pairs, max(1, len(vocabulary)))
                offsets = pa.array(np.searchsorted(rows, np.arange(part.count + 1)), pa.int32())
                out = pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, part.count), pa.array(n, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64())),
                ], ["id", "n", "terms", "counts"])
                yield out.filter(pa.array(n > 0))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(count, "id long, n long, terms array<int>, counts array<long>")


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets from 0 and values of a list column."""
    offsets = column.offsets.to_numpy()
    return offsets - offsets[0], column.flatten().to_numpy()


def _impacts(counts: DataFrame, weights: np.ndarray, documents: int, total: int) -> DataFrame:
    """Impact vectors of documents, with their lengths."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, terms = _flat(batch.column("terms"))
            _, tf = _flat(batch.column("counts"))
            # Python's integers: the product outgrows 64 bits on very large collections.
            m = np.array([25 + 75 * n * documents // total for n in batch.column("n").to_pylist()], np.int64)
            row = np.repeat(np.arange(len(m)), np.diff(offsets))
            impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * m[row]))
            squares = impacts.astype(float) ** 2 / np.maximum(weights[terms], 1)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("terms"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(impacts)),
                pa.array(np.sqrt(np.bincount(row, squares, len(m)))),
            ], ["id", "terms", "impacts", "length"])

    return counts.where("id is not null and size(terms) > 0").mapInArrow(
        weigh, "id long, terms array<int>, impacts array<long>, length double")


class _Best:
    """The best documents of one query so far."""

    def __init__(self, top: int):
        self.top, self.ids, self.scores = top, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A document needs this score to enter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        ids, scores = np.concatenate((self.ids, ids[good])), np.concatenate((self.scores, scores[good]))
        order = np.lexsort((ids, -scores))[:self.top]
        self.ids, self.scores = ids[order], scores[order]


class _Bucket:
    """Impact vectors of similar length, by document and by term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, offsets: np.ndarray, terms: np.ndarray, impacts: np.ndarray,
                 roots: np.ndarray):
        self.ids, self.lengths, self.offsets, self.terms, self.impacts = ids, lengths, offsets, terms, impacts
        order = np.argsort(terms, kind="stable")
        self.by_term = terms[order]
        self.rows = np.repeat(np.arange(len(ids)), np.diff(offsets))[order]
        self.values = (impacts / roots[terms])[order]

    def candidates(self, query: Query, least: int) -> np.ndarray:
        """Documents whose score could reach `least`."""
        focus = query.terms[:query.focus]
        first = np.searchsorted(self.by_term, focus)
        found = np.searchsorted(self.by_term, focus, "right") - first
        at = ranges(first, found)
        rows, values = self.rows[at], self.values[at]
        product = np.bincount(rows, values * np.repeat(query.coordinates[:query.focus], found), len(self.ids))
        seen = np.bincount(rows, values * values, len(self.ids))
        rest = math.sqrt(float(np.sum(query.coordinates[query.focus:] ** 2)))
        # Rounding leaves up to a billionth of the squared length behind; it must not turn a bound too low.
        left = np.sqrt(np.maximum(self.lengths ** 2 * _SLACK - seen, 0))
        return np.flatnonzero((product + rest * left) * _SLACK >= least)

    def score(self, query: Query, docs: np.ndarray, scratch: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; `scratch` holds a zero for every term, before and after."""
        sizes = np.diff(self.offsets)[docs]
        at = ranges(self.offsets[docs], sizes)
        scratch[query.terms] = query.counts
        parts = scratch[self.terms[at]] * self.impacts[at]
        scratch[query.terms] = 0
        return np.add.reduceat(parts, np.cumsum(sizes) - sizes)


def _scan(queries: list[Query], weights: np.ndarray, top: int, bucket: int):
    roots = np.sqrt(np.maximum(weights, 1))
    norms = [math.sqrt(float(np.sum(q.coordinates ** 2))) for q in queries]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in queries]
        open_ = list(range(len(queries)))
        scratch = np.zeros(len(weights), np.int64)
        for batch in batches:
            ids, lengths = batch.column("id").to_numpy(), batch.column("length").to_numpy()
            offsets, terms = _flat(batch.column("terms"))
            _, impacts = _flat(batch.column("impacts"))
            for a in range(0, len(ids), bucket):
                open_ = [q for q in open_ if norms[q] * lengths[a] * _SLACK >= best[q].least]
                if not open_:
                    break
                b = min(a + bucket, len(ids))
                cut = slice(offsets[a], offsets[b])
                docs = _Bucket(ids[a:b], lengths[a:b], offsets[a:b + 1] - offsets[a], terms[cut], impacts[cut], roots)
                for q in open_:
                    found = docs.candidates(queries[q], best[q].least)
                    if len(found):
                        best[q].add(docs.ids[found], docs.score(queries[q], found, scratch))
        sizes = [len(b.ids) for b in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.arange(len(queries)), sizes), pa.int32()),
                pa.array([q.id for q, n in zip(queries, sizes) for _ in range(n)], pa.int64()),
                pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best])),
            ], ["query", "query_id", "id", "score"])

    return scan


def _vectors(ids: list[int | None], terms: list[np.ndarray], weights: np.ndarray) -> list[Query]:
    out = []
    for id_, own in zip(ids, terms):
        own, counts = np.unique(own, return_counts=True)
        coordinates = counts * np.sqrt(weights[own])
        order = np.argsort(-coordinates, kind="stable")
        order = order[coordinates[order] > 0]
        if len(order):
            squares = np.cumsum(coordinates[order] ** 2)
            # The light coordinates left out have the longest lists and a fifth of the squared length.
            focus = int(np.searchsorted(squares, 0.8 * squares[-1])) + 1
            out.append(Query(id_, own[order], counts[order], coordinates[order], focus))
    return out


def _blocks(queries: DataFrame, most_bytes: int) -> Iterator[tuple[list[int | None], list[str]]]:
    ids, texts, size = [], [], 0
    for row in queries.toLocalIterator():
        ids.append(row.id)
        texts.append(row.text)
        size += len(row.text)
        if size > most_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def ranked_search(queries: DataFrame, docs: DataFrame, query_id: str = "item_id", query_text: str = "text", doc_id: str = "doc_id",
                  doc_text: str = "text", top: int = 10, bucket: int = 1024, block_chars: int = 4 << 20) -> DataFrame:
    """The `top` highest-scoring documents of every query: `query_id`, `rank` from 1, `id` of the document, `score`.

    Equal scores go by smaller document id; documents with a score of 0 are not
    listed, so a query without known words gets no row. Queries are taken in blocks
    of `block_chars` characters, each with a pass over all documents, so their
    number has no limit.

    Null and empty texts have no words. Every row of `docs` is a document of its
    own, also when it repeats another; a document without an id counts in the
    statistics but is not listed. Rows of `queries` that repeat id and text are one
    query; rows that share only the id are ranked apart. Other columns are ignored.
    """
    asked = queries.select(F.col(query_id).cast("long").alias("id"), F.col(query_text).cast("string").alias("text"))
    found = []
    for ids, texts in _blocks(asked.where("text is not null").distinct(), block_chars):
        parts = list(words(pa.array(texts), LETTERS_AND_DIGITS))
        vocabulary = pc.unique(pa.concat_arrays([p.words for p in parts]))
        terms = [t for p in parts for t in np.split(
            pc.index_in(p.words, vocabulary).to_numpy(), np.searchsorted(p.rows, np.arange(1, p.count)))]
        counts = materialize(_counts(docs, doc_id, doc_text, vocabulary))
        documents, total = counts.agg(F.count("*"), F.sum("n")).first()
        weights = np.zeros(len(vocabulary), np.int64)
        # One row for each term of this block of queries.
        for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        vectors = _vectors(ids, terms, weights)
        impacts = _impacts(counts, weights, documents, total or 1).sortWithinPartitions(F.desc("length"))
        best = impacts.mapInArrow(_scan(vectors, weights, top, bucket), "query int, query_id long, id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        found.append(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                     .select("query_id", "rank", "id", "score"))
    if not found:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    return functools.reduce(DataFrame.union, found)

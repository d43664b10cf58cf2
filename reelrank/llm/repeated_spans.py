"""Substring dedup by sliding spans of consecutive sentences.

A text is cut into sentences (after `.`, `!` or `?` before white space, and at
line ends). A sentence of more than `sentence_words` words is cut further, and
every `sentence_words` words of it count as a sentence, so a passage does not
escape by having few, long sentences. The words around a place decide whether a
cut lies there, so a passage gets the same cuts wherever in a sentence it begins.

From every part on, and up to every part, the shortest run worth `run_sentences`
sentences and of at least `run_words` words is hashed. A run found more than once
in the corpus stays where it comes first, by document id and then position; parts
that any later copy covers are removed. Short repeated phrases stay, since they
fill no run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.sources.tables import materialize

_WORD = re.compile(r"\S+")
_STOPS = np.frombuffer(b".!?", np.uint8)


def _cuts(words: list[str], most_words: int) -> list[int]:
    """Places before which to cut, at most `most_words` apart: the word of least hash in every window of that many."""
    hashes = list(map(xxhash.xxh3_64_intdigest, words))
    out, at = [], -1
    for begin in range(len(words) - most_words + 1):
        end = begin + most_words
        if at < begin:
            at = hashes.index(min(hashes[begin:end]), begin)
        elif hashes[end - 1] < hashes[at]:
            at = end - 1
        else:
            continue
        out.append(at)
    return out[1:] if out[0] == 0 else out


class Parts:
    """The sentences of a text, and the pieces of its long ones, in order."""

    def __init__(self, text: str, most_words: int):
        words, ends = [], []
        for line in text.split("\n"):
            words += line.split()
            ends.append(len(words))
        self.joined = " ".join(words).encode("utf-8", "surrogatepass")
        data = np.frombuffer(self.joined, np.uint8)
        gaps = np.append(np.flatnonzero(data == 32), len(data))
        stops = np.isin(data[gaps[:len(words)] - 1], _STOPS)
        stops[[e - 1 for e in ends if e]] = True
        bounds = np.concatenate(([0], np.flatnonzero(stops) + 1))
        sizes = np.diff(bounds)
        long = np.flatnonzero(sizes > most_words)
        # Pieces of half a sentence leave little of a passage outside the cuts that its copies share.
        inner = [a + c for a, b in zip(bounds[long].tolist(), bounds[long + 1].tolist()) for c in _cuts(words[a:b], max(1, most_words // 2))]
        pieces = np.repeat(sizes > most_words, sizes)
        self.bounds = np.sort(np.concatenate((bounds, np.array(inner, np.int64))))  # first word of each part, and the end
        # In words; a whole sentence weighs as much as the longest one that is not cut.
        self.weights = np.where(pieces[self.bounds[:-1]], np.diff(self.bounds), most_words)
        self.begins = np.concatenate(([0], gaps + 1))[self.bounds]  # in `joined`

    def runs(self, run_sentences: int, run_words: int, sentence_words: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """First part, end (exclusive) and 64-bit hash of every run."""
        words, weight = self.bounds, np.concatenate(([0], np.cumsum(self.weights)))
        n = len(self.weights)
        enough = (run_sentences - 1) * sentence_words + 1  # the last sentence counts from its first word on
        last = np.maximum(np.searchsorted(words, words[:-1] + run_words), np.searchsorted(weight, weight[:-1] + enough))
        first = np.minimum(np.searchsorted(words, words[1:] - run_words, "right"),
                           np.searchsorted(weight, weight[1:] - enough, "right")) - 1
        places = np.arange(n)
        spans = np.concatenate((places * (n + 1) + last, first * (n + 1) + places + 1))
        first, last = np.divmod(np.unique(spans[np.concatenate((last <= n, first >= 0))]), n + 1)
        whole = memoryview(self.joined)
        hashes = [xxhash.xxh3_64_intdigest(whole[a:b]) - 2**63
                  for a, b in zip(self.begins[first].tolist(), (self.begins[last] - 1).tolist())]
        return first, last, hashes


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_sentences: int = 3,
                          run_words: int = 16, sentence_words: int = 16, removed_col: str | None = None) -> DataFrame:
    """`docs` with the repeated sentences cut out of the text; all rows and other columns stay as they are.

    With `removed_col`, a column of that name holds the number of parts removed.

    Null texts stay null and texts without repeats stay unchanged to the
    character. Rows with a null id neither lose sentences nor claim any.
    Rows that share an id count as one document, so they lose nothing to each other.
    """

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, twice = [], [], []
            for text in batch.column(1):
                found = Parts(text.as_py(), sentence_words).runs(run_sentences, run_words, sentence_words)[2]
                different, copies = np.unique(np.array(found, np.int64), return_counts=True)
                sizes.append(len(different))
                hashes.append(different)
                twice.append(copies > 1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))), pa.array(np.concatenate(hashes)),
                pa.array(np.concatenate(twice))], ["id", "hash", "twice"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    # Each different run of a document is one row; where in it the run lies is found again when cutting.
    spans = (rows.where("id is not null and text is not null").select("id", "text")
             .mapInArrow(hash_runs, "id long, hash long, twice boolean"))
    # Saved before the join, so that the join may split a passage that much of the corpus holds.
    firsts = materialize(spans.groupBy("hash").agg(F.min("id").alias("first"), F.count("*").alias("docs"), F.max("twice").alias("any"))
                         .where("docs > 1 or any").select("hash", "first"))
    copies = lambda own: F.collect_list(F.when((F.col("id") == F.col("first")) == F.lit(own), F.col("hash")))
    later = (spans.join(firsts, "hash").where("twice or id <> first")
             .groupBy("id").agg(copies(False).alias("known"), copies(True).alias("own")))

    @F.arrow_udf("struct<text string, removed int>")
    def cut(text: pa.Array, known: pa.Array, own: pa.Array) -> pa.Array:
        texts, removed = text.to_pylist(), [0] * len(text)
        for k, (all_, later_) in enumerate(zip(known.to_pylist(), own.to_pylist())):
            if texts[k] is None or not (all_ or later_):
                continue
            gone_runs, first_stays = set(all_), set(later_)
            parts = Parts(texts[k], sentence_words)
            gone = np.zeros(len(parts.weights), bool)
            for a, b, h in zip(*parts.runs(run_sentences, run_words, sentence_words)):
                if h in gone_runs:
                    gone[a:b] = True
                elif h in first_stays:
                    gone_runs.add(h)
            words = [m.start() for m in _WORD.finditer(texts[k])]
            begins = [0, *(words[b] for b in parts.bounds[1:-1]), len(texts[k])]
            texts[k] = "".join(texts[k][a:b] for a, b, g in zip(begins, begins[1:], gone) if not g)
            removed[k] = int(gone.sum())
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(removed, pa.int32())], ["text", "removed"])

    done = rows.join(later, "id", "left").select("row", cut("text", "known", "own").alias("cut"))
    columns: list[Column] = [
        (F.col("cut.text") if name == text_col else F.col("row").getField(name)).alias(name) for name in docs.columns]
    if removed_col:
        columns.append(F.col("cut.removed").alias(removed_col))
    return done.select(columns)

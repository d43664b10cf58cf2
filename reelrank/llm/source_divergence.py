"""How the sources of a language differ in the words they use.

1. First pass: in how many documents of its language does each term occur? Terms in
   `least_docs` or more are kept; the count is exact.
2. The kept terms are split into shards of bounded size, and Spark builds a minimal
   perfect hash of each, with the terms in the order of their places.
3. Second pass: every task gets the shards and counts occurrences in one dense array
   of places for each (language, source) and shard. A term that is not kept may hash to a
   place too, so the term stored there decides. Shards beyond `pass_bytes` wait for
   a further pass, so the size of what is sent to the tasks has a bound whatever the
   vocabulary.
4. Shares of the terms are whole numbers, and differences are summed over blocks of terms.

Terms are runs of letters (any non-ASCII character counts as one), with A-Z in lower case.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm import perfect_hash
from reelrank.llm.terms import LETTERS, words
from reelrank.sources.tables import materialize

_COUNTS = "lang string, source string, term string, count long"


class Shard(NamedTuple):
    lang: str
    part: int
    parts: int  # shards of this language
    hash: perfect_hash.PerfectHash
    terms: pa.LargeBinaryArray  # by place


def _document_counts(docs: DataFrame) -> DataFrame:
    """(`lang`, `term`, `count`): documents of the language that hold the term, summed up per slice of texts only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()
            for part in words(batch.column("text"), LETTERS):
                terms = part.words.dictionary_encode()
                n = max(1, len(terms.dictionary))
                once = np.unique(part.rows * n + terms.indices.to_numpy())
                row, term = np.divmod(once, n)
                pairs, counts = np.unique(lang[part.first + row] * np.int64(n) + term, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    langs.dictionary.take(pa.array(pairs // n)), terms.dictionary.take(pa.array(pairs % n)).cast(pa.string()),
                    pa.array(counts, pa.int64())], ["lang", "term", "count"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, term string, count long")


def _shards(kept: DataFrame, shard_terms: int) -> DataFrame:
    """One row per shard: its hash and its terms in the order of their places."""

    def shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        terms = [t.encode() for t in rows.term]
        digest = perfect_hash.digests(terms)
        hash_ = perfect_hash.build(digest)
        stored = np.empty(len(terms), object)
        stored[hash_.places(digest)] = terms
        return pd.DataFrame({
            "lang": [key[0]], "part": [key[1]], "parts": [rows.parts.iloc[0]], "sizes": [hash_.sizes],
            "words": [hash_.words.tobytes()], "terms": [list(stored)], "bytes": [sum(map(len, terms)) + 12 * len(terms)]})

    sizes = kept.groupBy("lang").agg(F.ceil(F.count("*") / shard_terms).cast("int").alias("parts"))
    dealt = kept.join(sizes, "lang").withColumn("part", F.pmod(F.xxhash64("term"), "parts").cast("int"))
    # Dealt anew, as the join may have left a whole language in one task.
    return dealt.repartition("lang", "part").groupBy("lang", "part").applyInPandas(
        shard, "lang string, part int, parts int, sizes array<long>, words binary, terms array<binary>, bytes long")


def _passes(shards: DataFrame, pass_bytes: int) -> Iterator[list[Shard]]:
    """The shards in groups of at most `pass_bytes`, or one shard."""
    group, size = [], 0
    for row in shards.toLocalIterator():
        if group and size + row.bytes > pass_bytes:
            yield group
            group, size = [], 0
        bits = np.frombuffer(row.words, np.uint64)
        before = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1]))
        hash_ = perfect_hash.PerfectHash(np.array(row.sizes, np.int64), bits, before)
        group.append(Shard(row.lang, row.part, row.parts, hash_, pa.array(row.terms, pa.large_binary())))
        size += row.bytes
    if group:
        yield group


class _Slots:
    """Dense counts of one task, by group and shard."""

    def __init__(self, shards: list[Shard], most_slots: int):
        self.shards, self.most, self.used = shards, most_slots, 0
        self.counts: dict[tuple[str, int], np.ndarray] = {}

    def add(self, source: str, shard: int, places: np.ndarray, counts: np.ndarray) -> None:
        slots = self.counts.get((source, shard))
        if slots is None:
            slots = self.counts[source, shard] = np.zeros(len(self.shards[shard].terms), np.int64)
            self.used += len(slots)
        slots[places] += counts  # the places of one call are distinct

    def drain(self) -> Iterator[pa.RecordBatch]:
        for (source, shard), slots in self.counts.items():
            at = np.flatnonzero(slots)
            yield pa.RecordBatch.from_arrays([
                pa.array([self.shards[shard].lang] * len(at), pa.string()), pa.array([source] * len(at), pa.string()),
                self.shards[shard].terms.take(pa.array(at)).cast(pa.string()), pa.array(slots[at])],
                ["lang", "source", "term", "count"])
        self.counts, self.used = {}, 0


def _recount(docs: DataFrame, shards: list[Shard], most_slots: int) -> DataFrame:
    """Occurrences of the shards' terms in every (language, source)."""
    by_lang: dict[str, dict[int, int]] = {}
    for k, shard in enumerate(shards):
        by_lang.setdefault(shard.lang, {})[shard.part] = k

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _Slots(shards, most_slots)
        for batch in batches:
            groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"]).to_pylist()
            numbers: dict[tuple[str, str], int] = {}
            group = np.array([numbers.setdefault((g["lang"], g["source"]), len(numbers)) for g in groups], np.int64)
            for part in words(batch.column("text"), LETTERS):
                terms = part.words.dictionary_encode()
                n = max(1, len(terms.dictionary))
                digest = perfect_hash.digests(terms.dictionary.to_pylist())
                pairs, counts = np.unique(group[part.first + part.rows] * n + terms.indices.to_numpy(), return_counts=True)
                bounds = np.searchsorted(pairs, np.arange(len(numbers) + 1) * n)
                places: dict[str, list[tuple[int, np.ndarray]]] = {}
                for (lang, source), g in numbers.items():
                    if lang not in by_lang:
                        continue
                    if lang not in places:  # once for all sources of the language
                        places[lang] = [(k, _find(shards[k], terms.dictionary, digest)) for k in by_lang[lang].values()]
                    own = pairs[bounds[g]:bounds[g + 1]] - g * n
                    for k, place in places[lang]:
                        known = place[own] >= 0
                        if known.any():
                            slots.add(source, k, place[own[known]], counts[bounds[g]:bounds[g + 1]][known])
                if slots.used > most_slots:
                    yield from slots.drain()
        yield from slots.drain()

    return docs.select("lang", "source", "text").mapInArrow(count, _COUNTS)


def _find(shard: Shard, terms: pa.LargeBinaryArray, digest: np.ndarray) -> np.ndarray:
    """Place of each term in the shard, -1 where the term stored there is another one."""
    places = shard.hash.places(digest)
    same = pc.equal(shard.terms.take(pa.array(np.maximum(places, 0))), terms).to_numpy(zero_copy_only=False)
    return np.where(same, places, -1)


def _share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """1 + floor(10^9 * (count + 5) / (total + 5 * terms)), exact also where the product outgrows 64 bits."""
    wide = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(38,0)")
    return F.lit(1) + F.call_function("div", (wide(count) + 5) * F.lit(1_000_000_000).cast("decimal(10,0)"), wide(total) + wide(terms) * 5)


def _distances(key: tuple, shares: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of all pairs of sources over one block of terms."""
    names = sources.source.to_numpy()
    number = {s: k for k, s in enumerate(names)}
    terms, places = np.unique(shares.term.to_numpy(object), return_inverse=True)
    table = np.repeat(sources.unseen.to_numpy(np.int64)[:, None], len(terms), axis=1)
    table[shares.source.map(number).to_numpy(np.int64), places] = shares.share
    return pd.concat([
        pd.DataFrame({"lang": key[0], "source": name, "item": names, "value": np.abs(table - row).sum(axis=1)})
        for name, row in zip(names, table)])


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_docs: int = 30,
                      top_terms: int = 50, shard_terms: int = 1 << 14, pass_bytes: int = 64 << 20, most_slots: int = 8 << 20) -> DataFrame:
    """Distances between the sources of a language and the terms that mark each source.

    Returns `lang`, `source`, `part`, `item`, `value`, `rank`. Part `pair`: every other
    source of the language with the sum of the differences of all terms' shares, the most
    different first. Part `term`: the `top_terms` terms whose share in the source exceeds the
    language's the most. Equal values go by item in code point order.

    Null texts, languages and sources count as ''. Each row counts, also when it repeats
    another. A language without kept terms has pairs with value 0 and no terms; a source
    without any text still takes part. Other columns are ignored.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    docs = docs.select(blank(lang_col).alias("lang"), blank(source_col).alias("source"), blank(text_col).alias("text"))
    kept = materialize(_document_counts(docs).groupBy("lang", "term").agg(F.sum("count").alias("docs"))
                       .where(F.col("docs") >= least_docs).select("lang", "term"))
    passes = [materialize(_recount(docs, shards, most_slots).groupBy("lang", "source", "term").agg(F.sum("count").alias("count")))
              for shards in _passes(materialize(_shards(kept, shard_terms)), pass_bytes)]
    counts = functools.reduce(DataFrame.union, passes) if passes else docs.sparkSession.createDataFrame([], _COUNTS)

    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = (
        docs.groupBy("lang", "source").agg(F.lit(0).alias("none")).drop("none")
        .join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
        .join(terms, "lang", "left").fillna(0, ["total", "terms"])
    )
    groups = materialize(groups)
    shares = materialize(counts.join(groups, ["lang", "source"]).withColumn("share", _share("count", "total", "terms")))

    # A block holds about 130,000 shares, or one term of very many sources.
    blocks = groups.groupBy("lang").agg(
        F.ceil(F.max("terms") * F.count("*") / (1 << 17)).cast("int").alias("blocks"))
    others = groups.where("terms > 0").join(blocks, "lang").select(
        "lang", "source", _share(F.lit(0), "total", "terms").alias("unseen"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    dealt = shares.join(blocks, "lang").select(
        "lang", "source", "term", "share", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"))
    distances = (
        dealt.groupBy("lang", "block").cogroup(others.groupBy("lang", "block"))
        .applyInPandas(_distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(distances, ["lang", "source", "item"], "left").fillna(0, ["value"])

    whole = counts.groupBy("lang", "term").agg(F.sum("count").alias("count")).join(
        groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms")), "lang")
    usual = whole.select("lang", "term", _share("count", "total", "terms").alias("usual"))
    marks = shares.join(usual, ["lang", "term"]).where("share > usual").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, rows: rows.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked("pair", pairs).union(ranked("term", marks).where(F.col("rank") <= top_terms))

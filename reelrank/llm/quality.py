"""Text quality by counts and by distance from the language's usual distributions.

A document in good prose uses letters, digits, spaces and punctuation, and the
language's most common words, in about the usual proportions. The shares of a
whole corpus are the reference for each language; a document's Jensen-Shannon
distance to the nearest reference tells how unusual it is. Short documents say
too little about proportions and are judged by the plain counts alone.

Everything here is DataFrame expressions; no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\f\r"
_SPACES = r"[\x20\x09-\x0D]+"
# Lower-case letters first: each class is counted on what the ones before it left over.
_CLASSES = ("[a-z]+", _SPACES, "[A-Z]+", "[0-9]+", r"[!-/:-@\[-`{-~]+")
_WINDOW = 8


@dataclass(frozen=True)
class LanguageReference:
    """Shares of character classes and of common words in one language; the last share is the rest."""

    lang: str
    classes: tuple[float, ...]
    words: tuple[str, ...]
    shares: tuple[float, ...]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def split_words(text: str | Column) -> Column:
    """Runs of anything but ASCII white space; none for a null or blank text."""
    trimmed = F.btrim(text, F.lit(_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, _SPACES)).otherwise(F.array().cast("array<string>"))


def class_counts(text: str | Column) -> Column:
    """Number of lower-case letters, spaces, capitals, digits, ASCII symbols and other characters."""

    def count(rest: Column, classes: tuple[str, ...], counts: list[Column]) -> Column:
        if not classes:
            return F.array(*counts, F.length(rest).cast("double"))
        return _let(F.regexp_replace(rest, classes[0], ""), lambda less: count(
            less, classes[1:], [*counts, (F.length(rest) - F.length(less)).cast("double")]))

    return count(F.col(text) if isinstance(text, str) else text, _CLASSES, [])


def repeated_words(words: str | Column) -> Column:
    """Words that lie in a run of eight words which the text holds twice or more."""
    words = F.col(words) if isinstance(words, str) else words
    starts = F.sequence(F.lit(1), F.size(words) - _WINDOW + 1)
    windows = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, F.lit(_WINDOW))))

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda w, at: F.struct(w.alias("w"), at.alias("at"))))
        return _let(ordered, lambda o: _let(
            F.array_sort(F.transform(
                F.filter(o, lambda e, k: (F.get(o, k - 1)["w"] == e["w"]) | (F.get(o, k + 1)["w"] == e["w"])), lambda e: e["at"])),
            lambda p: F.aggregate(
                F.transform(p, lambda at, k: F.least(F.lit(_WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(_WINDOW)))),
                F.lit(0), lambda s, x: s + x)))

    repeated = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > _WINDOW, repeated).otherwise(0).cast("long")


def _distance(p: Column, q: tuple[float, ...]) -> Column:
    """Jensen-Shannon distance (0 to 1) of counts `p` from the shares `q`."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    total = F.greatest(F.aggregate(p, F.lit(0.0), lambda s, x: s + x), F.lit(1.0))
    terms = F.zip_with(p, F.array(*map(F.lit, q)), lambda a, b: _let(
        F.struct((a / total).alias("a"), b.alias("b")),
        lambda t: (part(t["a"], (t["a"] + t["b"]) / 2) + part(t["b"], (t["a"] + t["b"]) / 2)) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def fit_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", common_words: int = 10,
                   word_length: int = 4) -> list[LanguageReference]:
    """Shares over all documents with a text and a language, for every language.

    Common words are the `common_words` most frequent ones of up to
    `word_length` letters, which in most languages are its function words.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.lower(text_col).alias("lower"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null")
    counts = rows.select("lang", class_counts("text").alias("c"), F.size(split_words("text")).alias("n"))
    sums = counts.groupBy("lang").agg(F.sum("n").alias("n"), *[F.sum(F.col("c")[k]).alias(f"c{k}") for k in range(len(_CLASSES) + 1)])
    words = rows.select("lang", F.explode(F.filter(split_words("lower"), lambda w: F.length(w) <= word_length)).alias("word"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = words.groupBy("lang", "word").count().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= common_words)
    found: dict[str, list] = {}
    for r in top.orderBy("lang", "rank").collect():
        found.setdefault(r.lang, []).append((r.word, r["count"]))
    out = []
    for r in sums.orderBy("lang").collect():
        chars, own = [r[f"c{k}"] for k in range(len(_CLASSES) + 1)], found.get(r.lang, [])
        shares = [c / max(r.n, 1) for _, c in own]
        out.append(LanguageReference(r.lang, tuple(c / max(sum(chars), 1.0) for c in chars), tuple(w for w, _ in own),
                                     (*shares, max(0.0, 1 - sum(shares)))))
    return out


def judge_quality(docs: DataFrame, references: list[LanguageReference], id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = 50, most_class: float = 0.3, most_word: float = 0.42) -> DataFrame:
    """Counts, distances and verdict for every row.

    Returns `id`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`,
    `n_repeat_words`, `base_failed` (under 20 words, or over 30% of them in
    repeated runs), `class_distance` and `word_distance` to the nearest
    reference (null under `min_words` words or without references), and `kept`.

    A null text counts as empty: no words, so it fails. Repeated rows get the
    same answer each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("words", split_words("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(_SPACE))) > 0)
    common = sorted({w for r in references for w in r.words})
    counted = rows.select(
        "id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        repeated_words("words").alias("n_repeat_words"),
        class_counts("text").alias("classes"),
        # Common words between double spaces, so that neighbours can be counted by replacing.
        F.concat(F.lit(" "), F.array_join(F.filter(F.transform("words", F.lower), lambda w: w.isin(common)), "  "), F.lit(" ")).alias("common"),
    )
    times = F.array(*[(F.length("common") - F.length(F.replace("common", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2.0) for w in common]
                    or [F.lit(0.0)])
    counted = counted.withColumn("times", times)
    at = {w: k for k, w in enumerate(common)}

    def word_counts(r: LanguageReference) -> Column:
        own = [F.col("times")[at[w]] for w in r.words]
        return F.array(*own, F.col("n_words") - sum(own, F.lit(0.0)))

    nearest = lambda distances: F.array_min(F.array(*distances)) if distances else F.lit(None).cast("double")
    long_enough = F.col("n_words") >= min_words
    return counted.select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
        F.when(long_enough, nearest([_distance(F.col("classes"), r.classes) for r in references])).alias("class_distance"),
        F.when(long_enough, nearest([_distance(word_counts(r), r.shares) for r in references])).alias("word_distance"),
    ).withColumn("kept", ~F.col("base_failed") & (F.coalesce("class_distance", F.lit(0.0)) <= most_class)
                 & (F.coalesce("word_distance", F.lit(0.0)) <= most_word))

"""Secret scanning: fixed patterns, and character Markov models for strings no pattern knows.

Two models of character pairs are trained from labelled strings, one on random
strings and one on ordinary identifiers and words. A long unbroken string whose
log-likelihood is clearly higher under the random model is reported as a secret.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind string, start int, end int>>"
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LEAST = 20  # characters of a string that the model judges
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{_LEAST},}}")
_ALPHABET = string.ascii_letters + string.digits + "+/_=-"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio, random over ordinary, of each character given the one before it."""

    ratios: np.ndarray

    def score(self, text: str) -> float:
        """Mean log-likelihood ratio per character; above 0 the text looks random."""
        codes = _codes(text)
        return float(self.ratios[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def _codes(text: str) -> np.ndarray:
    table = np.full(128, len(_ALPHABET))
    table[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.append(len(_ALPHABET), table[np.minimum(points, 127)])


def fit_randomness(samples: Iterable[tuple[str, bool]]) -> RandomnessModel:
    """Train on (string, is random) pairs.

    Rare pairs fall back on how frequent the second character is, and 1% of
    that on chance, so characters that ordinary words lack count as evidence.
    """
    size = len(_ALPHABET) + 1
    counts = np.zeros((2, size, size))
    for text, is_random in samples:
        codes = _codes(text)
        np.add.at(counts[int(is_random)], (codes[:-1], codes[1:]), 1)
    single = counts.sum(axis=1, keepdims=True)
    single = 0.99 * single / np.maximum(single.sum(axis=2, keepdims=True), 1) + 0.01 / size
    chance = np.log((counts + 10 * single) / (counts.sum(axis=2, keepdims=True) + 10))
    return RandomnessModel(chance[1] - chance[0])


def random_samples(count: int = 4000, seed: int = 11) -> Iterator[tuple[str, bool]]:
    """Strings as key generators make them: hexadecimal, base 32, base 62 and base 64, all labelled random."""
    draw = random.Random(seed)
    for k in range(count):
        letters = ("0123456789abcdef", string.ascii_uppercase + "234567", string.ascii_letters + string.digits,
                   string.ascii_letters + string.digits + "+/")[k % 4]
        yield "".join(draw.choices(letters, k=draw.randint(20, 64))), True


def ordinary_samples(docs: DataFrame, text_col: str = "text", words: int = 20_000, texts: int = 4000) -> list[tuple[str, bool]]:
    """At most `words` different words of letters from about `texts` texts, labelled ordinary, and as many strings made of them.

    Texts are chosen by hash. Words are dealt over hash slots and every slot keeps
    one, so the sample depends neither on order nor on partitioning.
    """
    share = max(1, docs.count() // texts)
    chosen = docs.where(F.pmod(F.xxhash64(text_col), F.lit(share)) == 0)
    found = chosen.select(F.explode(F.split(text_col, r"[^A-Za-z_-]+")).alias("word")).where("length(word) between 2 and 60")
    slots = found.groupBy(F.pmod(F.xxhash64("word"), F.lit(words)).alias("slot")).agg(F.min("word").alias("word"))
    known = sorted(r.word for r in slots.collect())
    return [(w, False) for w in [*known, *ordinary_strings(known)]]


def ordinary_strings(words: list[str], count: int = 20_000, seed: int = 12) -> Iterator[str]:
    """Long strings that are no secrets: numbers, dates, times, UUIDs, versions, paths and names with numbers in them."""
    draw = random.Random(seed)
    words = words or ["page", "index", "file"]
    digits = lambda n: "".join(draw.choices(string.digits, k=n))
    date = lambda sep: sep.join((f"{draw.randint(1970, 2049)}", f"{draw.randint(1, 12):02}", f"{draw.randint(1, 28):02}"))
    time = lambda sep: sep.join(f"{draw.randint(0, n):02}" for n in (23, 59, 59))
    for k in range(count):
        name = draw.choice("-_/").join(draw.choices(words, k=draw.randint(1, 5)))
        yield (
            digits(draw.randint(8, 30)),
            f"{date(draw.choice('-_/'))}{draw.choice('_-/T')}{time(draw.choice('-_'))}{draw.choice('_-/')}{name}",
            f"{date('-')}/{date('-')}",
            str(uuid.UUID(int=draw.getrandbits(128))),
            f"{name}/{date('/')}/{name}-{digits(draw.randint(1, 6))}",
            f"{name}{draw.choice('-_=')}{digits(draw.randint(1, 12))}",
        )[k % 6]


def find_secrets(text: str | None, model: RandomnessModel, margin: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start and then kind."""
    if not text:
        return []
    found = [(1, *m.span()) for m in _ACCESS.finditer(text)] + [(2, *m.span()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        # The value's length is checked after matching: a short value still uses up its text.
        found += [(0, *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    base = sorted((a, b) for _, a, b in found)
    for m in _CANDIDATE.finditer(text):
        at = m.start()
        for a, b in [*((a, b) for a, b in base if a < m.end() and m.start() < b), (m.end(), m.end())]:
            if a - at >= _LEAST and model.score(text[at:a]) >= margin:
                found.append((3, at, a))
            at = max(at, b)
    return [(KINDS[k], a, b) for a, k, b in sorted((a, k, b) for k, a, b in found)]


def scan_secrets(text: str | Column, model: RandomnessModel, margin: float = 2.0) -> Column:
    """Spans of secrets in whole texts as an array of `kind`, `start` and `end` (code points, end exclusive).

    Kinds are `assign` (a value given to a password-like name), `access` (an
    access key id), `hex` (a long hexadecimal string) and `random` (found by
    the model, in what the others leave of a long string). Null and empty texts give an empty array.
    """

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py(), model, margin)] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return scan(text)


def redact(text: str | Column, spans: str | Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by `mark`; overlapping spans are replaced as one."""
    text = F.col(text) if isinstance(text, str) else text

    def step(done: Column, span: Column) -> Column:
        more = F.concat(done.text, F.substring(text, done.at + 1, span.start - done.at), F.lit(mark))
        return F.struct(F.when(span.start >= done.at, more).otherwise(done.text).alias("text"), F.greatest(done.at, span.end).alias("at"))

    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    cut = F.aggregate(spans, begin, step, lambda done: F.concat(done.text, F.substring(text, done.at + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)

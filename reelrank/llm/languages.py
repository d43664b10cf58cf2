"""Language identification by compression.

A text compresses best with a dictionary in its own language. Each language's
dictionary is raw sample text for zstandard; a text is cut into pieces, each
piece is compressed with every dictionary, and the language with the smallest
total wins. Texts and samples are compared as lower-case words without digits
and punctuation, and pieces are short, so that a text's own repetitions do not
outweigh the dictionary. The relative lead over the runner-up is the score; a narrow lead
means that the text fits several languages or none, and it is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
RESULT = "struct<lang string, score double, accepted boolean>"
_NO_LETTERS = re.compile(r"[\W\d_]+")


def _plain(text: str) -> bytes:
    """Lower-case words joined by single spaces."""
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "surrogatepass")


@dataclass(frozen=True)
class LanguageModel:
    """Dictionaries by language, the most frequent language of the sample first."""

    samples: tuple[tuple[str, bytes], ...]


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_texts: int = 100,
                  sample_chars: int = 300) -> LanguageModel:
    """Dictionaries from at most `sample_texts` texts per language, `sample_chars` characters of each.

    The sample is the texts with the smallest hashes, so it does not depend on
    the order or partitioning of the rows. Rows with a null text or language
    are left out. Memory on the driver is bounded by languages x texts x chars.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null and length(text) > 0")
    piece = F.struct(F.xxhash64("text").alias("at"), F.substring("text", 1, sample_chars).alias("piece"))
    # Texts are dealt over hash slots and each slot keeps its smallest, which is a partial aggregate.
    slots = rows.groupBy("lang", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(sample_texts)).alias("slot")).agg(
        F.min(piece).alias("one"), F.count("*").alias("n"))
    found: dict[str, list] = {}
    for r in slots.collect():
        found.setdefault(r.lang, []).append((r.one.at, r.one.piece, r.n))
    order = sorted(found, key=lambda lang: (-sum(x[2] for x in found[lang]), lang))
    return LanguageModel(tuple((lang, _plain(" ".join(x[1] for x in sorted(found[lang])))) for lang in order))


class _Classifier:
    def __init__(self, model: LanguageModel, piece_bytes: int, level: int):
        self.piece = piece_bytes
        self.names = [name for name, _ in model.samples]
        self.compressors = []
        for _, sample in model.samples:
            # A raw-content dictionary must not be empty.
            words = zstandard.ZstdCompressionDict(sample or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False))
        self.empty = [len(c.compress(b"")) for c in self.compressors]

    def __call__(self, text: str | None) -> tuple[str, float]:
        if not self.names or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = _plain(text)
        sizes = np.zeros(len(self.names))
        for at in range(0, len(data), self.piece):
            piece = data[at:at + self.piece]
            sizes += [len(c.compress(piece)) - e for c, e in zip(self.compressors, self.empty)]
        best = int(np.argmin(sizes))  # ties go to the more frequent language
        if len(sizes) == 1:
            return self.names[0], 1.0
        second = np.partition(sizes, 1)[1]
        return self.names[best], float((second - sizes[best]) / max(second, 1.0))


def detect_language(text: str | Column, model: LanguageModel, margin: float = 0.002,
                    piece_bytes: int = 1024, level: int = 5) -> Column:
    """Struct of `lang`, `score` (0 to 1, the relative lead) and `accepted` (lead of at least `margin`).

    A null text, a text without a letter, or a model without languages gives
    `und`, 0 and not accepted. The whole text is compressed, piece by piece.
    """

    @F.arrow_udf(RESULT)
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classify = _Classifier(model, piece_bytes, level)
        for texts in batches:
            found = [classify(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([
                pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64()),
                pa.array([f[0] != UNKNOWN and f[1] >= margin for f in found], pa.bool_()),
            ], ["lang", "score", "accepted"])

    return detect(text)

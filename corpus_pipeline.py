"""From raw documents to packed training sequences, in five stages.

Each stage is a function `(spark, docs, data_dir) -> DataFrame`. All but the last
return the columns of `docs`. `run` writes every stage's result as Parquet and
reads it back for the next one, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import languages, near_copies, packing, queries, repeated_spans, secrets
from reelrank.sources.tables import publish, read_table, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text fits no language, or several equally well; null and letterless texts go too."""
    model = languages.fit_languages(docs)
    return docs.where(languages.detect_language("text", model)["accepted"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and one of repeated rows.

    Rows with a null id belong to no group and stay.
    """
    extra = near_copies.near_copies(docs).where("not kept").select(F.col("id").alias("doc_id")).distinct()
    # Both steps need the rows of an id together, which is one shuffle.
    single = docs.where("doc_id is not null").join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return single.select(docs.columns).union(docs.where("doc_id is null"))


def _refresh_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds already out of the texts; every document stays."""
    return _refresh_length(repeated_spans.remove_repeated_spans(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and other random-looking strings by a mark; every document stays."""
    spans = secrets.scan_secrets("text", queries.secret_model(docs))
    return _refresh_length(docs.withColumn("text", secrets.redact("text", spans)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the texts as pieces of training sequences of 1024 tokens."""
    return packing.pack_documents(docs, queries.vocabulary("byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table; results lie in a new folder of the shared output root."""
    home = table_path(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = publish(stage(spark, docs, data_dir), f"{home}/{number}")
    return docs

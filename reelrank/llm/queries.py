"""The operators applied to whole tables; each query is a function `(spark, data_dir) -> DataFrame`.

Vocabulary files are read from the folder in the environment variable
TOKENIZER_DIR, which must be the same on every node.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    bpe, languages, near_copies, near_vectors, packing, quality, ranked_search, repeated_bytes, repeated_spans, secrets, sharding,
    source_divergence, warc)
from reelrank.sources.tables import read_table, table_path


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds already: doc_id, text, removed sentences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_spans.remove_repeated_spans(docs, removed_col="n_removed")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    path = vocabulary("word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents")
    tokens = docs.select("doc_id", bpe.encode_and_decode("text", path).alias("tokens")).select("doc_id", "tokens.*")
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, distances from the usual distributions and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    return quality.judge_quality(docs, quality.fit_references(docs)).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of nearly equal embeddings within a label."""
    found = near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = languages.fit_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", languages.detect_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard of at most 32 MB of text for every document."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), 32 << 20).withColumnRenamed("id", "doc_id")


def secret_model(docs: DataFrame) -> secrets.RandomnessModel:
    return secrets.fit_randomness([*secrets.random_samples(), *secrets.ordinary_samples(docs)])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind, with their places."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", secrets.scan_secrets("text", secret_model(docs)).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(places(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        places("spans").alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as WARC archives and read back: payload size and digest, and what each revisit refers to."""
    path = table_path(spark, "archives", uuid.uuid4().hex)
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    full = warc.read_warc(spark, path).where("record_type = 'response'").select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest("payload").alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"))
    again = warc.read_warc(spark, path, payload=False).where("record_type = 'revisit'").select(
        page("record_id").alias("page_id"), "payload_bytes", F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
    return full.union(again)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    found = near_copies.near_copies(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur anywhere else too."""
    found = repeated_bytes.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that mark each source."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = ranked_search.ranked_search(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")

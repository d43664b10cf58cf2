"""Content features from genre text: tokens, hashed TF-IDF, and content similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.constants import GENRE_BUCKET_COUNT, GENRE_WORD_BUCKETS, SIMILARITY_THRESHOLD
from reelrank.functions.text import split_words
from reelrank.functions.vectors import dot
from reelrank.operators.ranking import by_score, top_k
from reelrank.operators.similarity import cosine_pairs
from reelrank.sources.tables import materialize


def genre_tokens(movies: DataFrame) -> DataFrame:
    """Genre text as lower-case words: pipes become spaces, split on white space, order and repeats kept."""
    return movies.select("mid", split_words(F.lower(F.translate("genres", "|", " "))).alias("tokens"))


def genre_tfidf(movies: DataFrame, buckets: dict[str, int] = GENRE_WORD_BUCKETS) -> DataFrame:
    """(mid, bucket, tf, weight) with weight = tf * ln((N + 1) / (df + 1)).

    Known genre words map to their bucket through a literal map; N is the
    number of movies and df the number of movies with the bucket. Both
    statistics are tiny aggregates joined back (one row, and one row per bucket).
    """
    lookup = F.create_map(*[x for kv in buckets.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    toks = genre_tokens(movies)
    hits = toks.select("mid", F.explode("tokens").alias("tok")).select(
        "mid", F.try_element_at(lookup, F.col("tok")).alias("bucket")
    ).where(F.col("bucket").isNotNull())
    tf = hits.groupBy("mid", "bucket").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    n_docs = movies.agg(F.count(F.lit(1)).alias("n"))
    doc_freq = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    return (
        tf.join(doc_freq, "bucket")
        .crossJoin(n_docs)
        .select(
            "mid", F.col("bucket").cast("int").alias("bucket"), "tf",
            (F.col("tf") * F.log((F.col("n") + 1) / (F.col("df") + 1))).alias("weight"),
        )
    )


def dense_weights(tfidf: DataFrame, size: int = GENRE_BUCKET_COUNT) -> DataFrame:
    """Per movie, its dense weight vector over the buckets (0.0 where absent) and its tf signature."""
    per_movie = tfidf.groupBy("mid").agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "weight"))).alias("w"),
        F.array_sort(F.collect_list(F.struct("bucket", "tf"))).alias("signature"),
    )
    vec = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                      lambda i: F.coalesce(F.try_element_at("w", i), F.lit(0.0)))
    return per_movie.select("mid", "signature", vec.alias("vec"))


def content_recs(movies: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Movie pairs whose genre TF-IDF cosine is strictly above `threshold`, ranked per source.

    Movies with the same bucket counts have the same vector, so similarity is
    computed between distinct signatures (each represented by its smallest
    mid) and then expanded to the member movies; members of one signature
    pair with each other at that vector's self-cosine.
    """
    # Computed once: the signature vectors and the member lists below both read it several times.
    dense = materialize(dense_weights(genre_tfidf(movies)).where(dot("vec", "vec") > F.lit(0.0)))
    groups = materialize(dense.groupBy("signature").agg(F.min("mid").alias("sig"), F.first("vec").alias("vec")))
    members = dense.join(groups.select("signature", "sig"), "signature").select("mid", "sig")
    across = cosine_pairs(groups, "sig", "vec", threshold).select(
        F.col("src").alias("sa"), F.col("dst").alias("sb"), "score"
    )
    within = groups.select(
        F.col("sig").alias("sa"), F.col("sig").alias("sb"),
        (dot("vec", "vec") / (F.sqrt(dot("vec", "vec")) * F.sqrt(dot("vec", "vec")))).alias("score"),
    ).where(F.col("score") > F.lit(threshold))
    sig_pairs = across.unionByName(within)
    pairs = (
        sig_pairs.join(members.select(F.col("sig").alias("sa"), F.col("mid").alias("src_mid")), "sa")
        .join(members.select(F.col("sig").alias("sb"), F.col("mid").alias("mid")), "sb")
        .where(F.col("src_mid") != F.col("mid"))
        .select("src_mid", "mid", "score")
    )
    return top_k(pairs, ["src_mid"], [by_score(), F.asc("mid")], None).select(
        "src_mid", "mid", "score", F.col("rank").cast("int").alias("rank")
    )

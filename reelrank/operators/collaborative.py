"""Explicit-feedback matrix factorisation: training, scoring, evaluation and tuning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.constants import ALS_ITERATIONS, ALS_RANK, ALS_REG, SIMILARITY_THRESHOLD, USER_RECS_SIZE
from reelrank.functions.vectors import dot
from reelrank.operators.joins import checked_broadcast
from reelrank.operators.ranking import by_score, top_k
from reelrank.operators.retrieval import best_products, fits_catalogue
from reelrank.operators.similarity import (
    cosine_pairs,
    grouped_cosine_pairs,
    nonzero_vectors,
    simhash_bands,
    top_dot_products,
)

INT_MAX = 2**31 - 1
PAIR_PARTITIONS = 200  # tasks that share the pairs of all users and movies


def user_item_pairs(accepted: DataFrame) -> DataFrame:
    """Every (uid, mid) of the distinct rating users times the distinct rated movies.

    The output is |U| * |M| rows by definition; it is a cartesian product of
    two deduplicated id lists, with no per-pair data carried.
    """
    # Few users make many pairs, so they are dealt to many tasks whatever their own size.
    users = accepted.select("uid").distinct().repartition(PAIR_PARTITIONS, "uid")
    movies = accepted.select("mid").distinct()
    return users.crossJoin(checked_broadcast(movies))


def predict_ratings(pairs: DataFrame, user_factors: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """Dot-product prediction for each (uid, mid) pair whose user and movie both have a vector."""
    u = user_factors.select("uid", F.col("features").alias("uf"))
    m = movie_factors.select("mid", F.col("features").alias("mf"))
    return (
        pairs.join(u, "uid", "inner")
        .join(m, "mid", "inner")
        .select("uid", "mid", dot("uf", "mf").alias("prediction"), *[c for c in pairs.columns if c not in ("uid", "mid")])
    )


def rmse(actual: DataFrame, predicted: DataFrame) -> DataFrame:
    """One row (pairs, rmse) over the (uid, mid) pairs present in both inputs; rmse null when none."""
    joined = actual.select("uid", "mid", "score").join(predicted.select("uid", "mid", "prediction"), ["uid", "mid"])
    return joined.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sqrt(F.avg(F.pow(F.col("score") - F.col("prediction"), 2))).alias("rmse"),
    )


def split_ratings(latest: DataFrame, train_weight: float = 0.8, seed: int = 0) -> DataFrame:
    """Tag each rating 'train' or 'test' by a seeded hash of (uid, mid).

    The side depends only on the pair and the seed, so reruns and any
    repartitioning agree, and no shuffle is needed.
    """
    bucket = F.pmod(F.xxhash64(F.col("uid"), F.col("mid"), F.lit(seed)), F.lit(1_000_000))
    side = F.when(bucket < F.lit(int(round(train_weight * 1_000_000))), F.lit("train")).otherwise(F.lit("test"))
    return latest.withColumn("side", side)


def _check_int_ids(ratings: DataFrame) -> None:
    bad = ratings.where(
        (F.col("uid") > INT_MAX) | (F.col("uid") < -INT_MAX - 1)
        | (F.col("mid") > INT_MAX) | (F.col("mid") < -INT_MAX - 1)
    ).limit(1).count()
    if bad:
        raise ValueError("ALS needs user and movie ids within the 32-bit integer range")


def als_estimator(rank: int = ALS_RANK, iters: int = ALS_ITERATIONS, reg: float = ALS_REG, seed: int = 0,
                  blocks: int = 10, movie_blocks: int = 5) -> ALS:
    return ALS(
        rank=rank, maxIter=iters, regParam=reg, seed=seed,
        userCol="uid", itemCol="mid", ratingCol="score",
        implicitPrefs=False, coldStartStrategy="drop", nonnegative=False,
        numUserBlocks=blocks, numItemBlocks=movie_blocks,
    )


def train_als(latest: DataFrame, rank: int = ALS_RANK, iters: int = ALS_ITERATIONS,
              reg: float = ALS_REG, seed: int = 0, blocks: int = 16, movie_blocks: int = 5) -> ALSModel:
    """Fit explicit-feedback ALS on one rating per (uid, mid).

    The initial vectors depend on the number of user blocks, so it is a
    parameter and not taken from the cluster's cores. Every iteration sends a
    user's vector to each movie block with a movie that the user rated, which is nearly
    all of them, so there are few. Raise both for data whose blocks outgrow an executor.
    """
    # Kept, since the fit runs the query behind its input more than once.
    ratings = latest.select("uid", "mid", "score").persist()
    try:
        _check_int_ids(ratings)
        data = ratings.select(F.col("uid").cast("int").alias("uid"), F.col("mid").cast("int").alias("mid"), "score")
        return als_estimator(rank, iters, reg, seed, blocks, movie_blocks).fit(data)
    finally:
        ratings.unpersist()


def model_factors(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    """The learned vectors as (uid, features) and (mid, features) tables."""
    users = model.userFactors.select(F.col("id").cast("bigint").alias("uid"), "features")
    movies = model.itemFactors.select(F.col("id").cast("bigint").alias("mid"), "features")
    return users, movies


def factor_table(model: ALSModel) -> DataFrame:
    users, movies = model_factors(model)
    return users.select(F.lit("user").alias("kind"), F.col("uid").alias("id"), "features").unionByName(
        movies.select(F.lit("movie").alias("kind"), F.col("mid").alias("id"), "features")
    )


def fit_users(ratings: DataFrame, movie_factors: DataFrame, reg: float = ALS_REG) -> DataFrame:
    """(`uid`, `features`): the vector that fits each user's scores best while the movie vectors stay as they are.

    It minimises the squared errors plus `reg` times the number of scores times its squared length,
    as one step of training does. `ratings` holds one score per user and movie; users
    without a score for a movie with a vector have no row.
    """
    movies = movie_factors.select("mid", F.col("features").cast("array<double>").alias("v"))
    rated = ratings.join(F.broadcast(movies) if fits_catalogue(movies, "v") else movies, "mid").select("uid", "score", "v")

    def fit(user: pd.DataFrame) -> pd.DataFrame:
        v = np.stack(user.v.to_list())
        normal = v.T @ v + reg * len(v) * np.eye(v.shape[1])
        return pd.DataFrame({"uid": user.uid.iloc[:1], "features": [np.linalg.solve(normal, v.T @ user.score.to_numpy())]})

    return rated.groupBy("uid").applyInPandas(fit, "uid bigint, features array<double>")


def user_recs(
    accepted: DataFrame, user_factors: DataFrame, movie_factors: DataFrame, k: int = USER_RECS_SIZE
) -> DataFrame:
    """Best `k` movies per rating user by dot product, positives only, ties by smaller mid.

    Users are rating users with a vector, candidates are rated movies with a
    vector; already-rated movies stay in. A catalogue of bounded size goes to
    the users; a larger one is scored block against block.
    """
    users = user_factors.join(accepted.select("uid").distinct(), "uid", "left_semi")
    movies = movie_factors.join(accepted.select("mid").distinct(), "mid", "left_semi")
    if fits_catalogue(movies):
        return best_products(users, movies, k)
    # The unfiltered vector tables bound the block sizes; counting them reads only file footers.
    scored = top_dot_products(users, movies, "uid", "mid", "features", k,
                              left_rows=user_factors.count(), right_rows=movie_factors.count())
    ranked = top_k(scored, ["lid"], [by_score(), F.asc("rid")], k)
    return ranked.select(
        F.col("lid").alias("uid"), F.col("rank").cast("int").alias("rank"),
        F.col("rid").alias("mid"), "score",
    )


def item_similarity(movie_factors: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Movie pairs with factor cosine strictly above `threshold`, both directions, ranked per source."""
    pairs = cosine_pairs(movie_factors, "mid", "features", threshold)
    ranked = top_k(pairs, ["src"], [by_score(), F.asc("dst")], None)
    return ranked.select(
        F.col("src").alias("src_mid"), F.col("dst").alias("mid"), "score",
        F.col("rank").cast("int").alias("rank"),
    )


def approx_item_similarity(
    movie_factors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    bands: int = 24,
    bits: int = 6,
    seed: int = 7,
) -> DataFrame:
    """Near-neighbour movie pairs found by sign-random-projection LSH, each scored exactly.

    Vectors are compared only within a shared (band, key) bucket, about
    bands / 2**bits of all pairs. A pair exactly at the threshold (angle
    0.927) shares a band with probability 1 - (1 - 0.705**bits)**bands,
    0.96 with the defaults, and more similar pairs more often. Every
    candidate is re-scored with its exact cosine and kept only above the
    threshold, in both directions.
    """
    clean = nonzero_vectors(movie_factors, "features")
    banded = simhash_bands(clean, "mid", "features", bands, bits, seed)
    pairs = grouped_cosine_pairs(banded, ["band", "key"], threshold)
    return pairs.dropDuplicates(["src", "dst"]).select(
        F.col("src").alias("src_mid"), F.col("dst").alias("mid"), "score"
    )


TUNING_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("reg", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
])

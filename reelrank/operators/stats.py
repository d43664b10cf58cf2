"""Popularity statistics over accepted ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.constants import GENRE_LABELS, HALF_STAR_SCORES
from reelrank.functions.timefmt import utc_yearmonth
from reelrank.operators.ranking import top_k, top_n


def rating_months(accepted: DataFrame) -> DataFrame:
    """Each accepted rating as (mid, score, yearmonth) with the month in UTC."""
    return accepted.select("mid", "score", utc_yearmonth("timestamp").alias("yearmonth"))


def rating_counts(accepted: DataFrame) -> DataFrame:
    """Ratings per movie, every repeat counted."""
    return accepted.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def monthly_rating_counts(accepted: DataFrame) -> DataFrame:
    """Ratings per (yearmonth, mid)."""
    return (
        rating_months(accepted)
        .groupBy("yearmonth", "mid")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def average_scores(accepted: DataFrame) -> DataFrame:
    """Plain mean score per rated movie."""
    return accepted.groupBy("mid").agg(F.avg("score").alias("avg"))


def distinct_ids(accepted: DataFrame) -> DataFrame:
    """Users and movies with at least one accepted rating, as (kind, id)."""
    users = accepted.select(F.lit("user").alias("kind"), F.col("uid").alias("id")).distinct()
    movies = accepted.select(F.lit("movie").alias("kind"), F.col("mid").alias("id")).distinct()
    return users.unionByName(movies)


def genre_membership(movies: DataFrame, labels: tuple[str, ...] = GENRE_LABELS) -> DataFrame:
    """(mid, genre) for every label whose lower-case text occurs in the movie's lower-case genres.

    The label list is a literal array filtered per row, so this is a narrow
    projection with no join.
    """
    g = F.lower(F.col("genres"))
    members = F.filter(
        F.array(*[F.lit(lab) for lab in labels]), lambda lab: g.contains(F.lower(lab))
    )
    return movies.select("mid", F.explode(members).alias("genre"))


def genre_top_movies(movies: DataFrame, avgs: DataFrame, k: int = 10) -> DataFrame:
    """Best `k` movies of every genre label by average score, ties by smaller mid."""
    members = genre_membership(movies).join(avgs.select("mid", "avg"), "mid", "inner")
    return top_k(members, ["genre"], [F.desc("avg"), F.asc("mid")], k).select(
        "genre", F.col("rank").cast("int").alias("rank"), "mid", "avg"
    )


def most_rated(counts: DataFrame, n: int = 10) -> DataFrame:
    """Global top `n` movies by count, ties by smaller mid."""
    return top_n(counts, [F.desc("count"), F.asc("mid")], n).select(
        F.col("rank").cast("int").alias("rank"), "mid", "count"
    )


def hot_movies(monthly: DataFrame, n: int = 10) -> DataFrame:
    """First `n` monthly counts, latest month first, then by count, then mid."""
    return top_n(monthly, [F.desc("yearmonth"), F.desc("count"), F.asc("mid")], n).select(
        F.col("rank").cast("int").alias("rank"), "yearmonth", "mid", "count"
    )


def new_movies(movies: DataFrame, avgs: DataFrame, n: int = 10) -> DataFrame:
    """First `n` movies by release text descending (code-point order), then mid, with average score."""
    head = top_n(movies.select("mid", "issue"), [F.desc("issue"), F.asc("mid")], n)
    return head.join(avgs, "mid", "left").select(
        F.col("rank").cast("int").alias("rank"), "mid", "issue",
        F.coalesce(F.col("avg"), F.lit(0.0)).alias("avg"),
    )


def rating_histogram(accepted: DataFrame, key: str = "uid") -> DataFrame:
    """Per key, the count of accepted ratings at each half-star value, zero-filled.

    One aggregation with a conditional count per bin (partial aggregates, so a
    hot user is combined map-side), then the ten counts are unpivoted.
    """
    counts = accepted.groupBy(key).agg(
        *[F.count_if(F.col("score") == F.lit(b)).alias(f"b{i}") for i, b in enumerate(HALF_STAR_SCORES)]
    )
    return unpivot_bins(counts, key)


def unpivot_bins(counts: DataFrame, key: str) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(b).alias("bin"), F.col(f"b{i}").cast("bigint").alias("count"))
        for i, b in enumerate(HALF_STAR_SCORES)
    ])
    return counts.select(key, F.inline(pairs))

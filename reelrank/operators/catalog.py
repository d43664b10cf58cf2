"""Catalogue operators: tag sets, search documents, hydration and keyed lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.joins import checked_broadcast
from reelrank.sources.ingest import latest_ratings

ANSWER_PARTITIONS = 64  # tasks that share the answers to requests for a movie's tags


def tags_by_movie(tags: DataFrame) -> DataFrame:
    """Per movie, its distinct tag values (case-sensitive) sorted by code point and joined with '|'.

    collect_set deduplicates map-side, so a much-tagged movie ships each of
    its distinct tags once per task.
    """
    return tags.groupBy("mid").agg(
        F.array_join(F.array_sort(F.collect_set("tag")), "|").alias("tags")
    )


def movies_with_tags(movies: DataFrame, tag_sets: DataFrame) -> DataFrame:
    """Search documents: every movie with its tag string, null when untagged."""
    return movies.join(tag_sets, "mid", "left")


def movies_with_scores(movies: DataFrame, avgs: DataFrame) -> DataFrame:
    """Movies that have an average score, with it; unrated movies drop out."""
    return movies.join(avgs.select("mid", "avg"), "mid", "inner")


def hydrate(recs: DataFrame, movies: DataFrame, avgs: DataFrame, fields=("name", "genres")) -> DataFrame:
    """Attach catalogue fields and average score (0.0 when unrated); unknown movies drop out."""
    cat = movies.select("mid", *fields)
    return (
        recs.join(cat, "mid", "inner")
        .join(avgs.select("mid", "avg"), "mid", "left")
        .withColumn("avg", F.coalesce(F.col("avg"), F.lit(0.0)))
    )


def callers(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests whose username matches a user exactly, with that user's uid as `caller`."""
    return requests.join(
        users.select(F.col("username").alias("_u"), F.col("uid").alias("caller")),
        requests["username"] == F.col("_u"),
        "inner",
    ).drop("_u")


def lookup_users(requests: DataFrame, users: DataFrame, by: str = "username") -> DataFrame:
    """Each request resolved to a user by exact `username` (or by `uid`), with (found, uid, username)."""
    if by == "uid":
        keyed = requests.where(F.col("uid").isNotNull()).select("req_id", F.col("uid").alias("_k"))
        u = users.select(F.col("uid").alias("_u"), "uid", "username")
        return keyed.join(u, keyed["_k"] == u["_u"], "left").select(
            "req_id", F.col("_k").alias("uid"), F.col("_u").isNotNull().alias("found"), "username"
        )
    named = requests.where(F.col("username").isNotNull()).select("req_id", "username")
    u = users.select(F.col("username").alias("_u"), "uid")
    return named.join(u, named["username"] == u["_u"], "left").select(
        "req_id", "username", F.col("uid").isNotNull().alias("found"), "uid"
    )


def lookup_movies(requests: DataFrame, movies: DataFrame, avgs: DataFrame) -> DataFrame:
    """Each movie request with catalogue fields, average score and existence."""
    cat = movies.select("mid", "name", "genres", "issue", F.lit(True).alias("_found"))
    return (
        requests.select("req_id", "mid")
        .join(cat, "mid", "left")
        .join(avgs, "mid", "left")
        .select(
            "req_id", "mid",
            F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
            "name", "genres", "issue",
            F.when(F.col("_found"), F.coalesce(F.col("avg"), F.lit(0.0))).alias("avg"),
        )
    )


def lookup_ratings(requests: DataFrame, users: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each request with a movie and a known caller, with the caller's current rating of it.

    Only the requested (uid, mid) pairs are reduced to their latest rating:
    the accepted ratings are first cut to those pairs by a semi join.
    """
    reqs = callers(requests.where(F.col("mid").isNotNull()), users).select(
        "req_id", F.col("caller").alias("uid"), "mid"
    )
    wanted = accepted.join(checked_broadcast(reqs.select("uid", "mid").distinct()), ["uid", "mid"], "left_semi")
    r = latest_ratings(wanted).select("uid", "mid", "score", "timestamp", F.lit(True).alias("_found"))
    return reqs.join(r, ["uid", "mid"], "left").select(
        "req_id", "uid", "mid",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        "score", "timestamp",
    )


def lookup_tags(requests: DataFrame, users: DataFrame, tags: DataFrame, numbered: bool = False) -> DataFrame:
    """Tag rows of the requested movie ('tag') or of the caller on it ('mytag'), repeats kept.

    `numbered` adds the request's `route` and each row's `rank` in its answer by time, tag and user.
    That is the row's place among the tags of the movie, or of the user on it, so it is found before
    the join and the answers, which can be far larger than the tags, are not sorted.

    The tags of a movie are dealt to many tasks, as a popular one is asked for often.
    """
    def placed(*keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("timestamp", "tag", "uid"))
        return tags.withColumn("rank", rank) if numbered else tags

    cols = ["req_id", "uid", "mid", "tag", "timestamp", *(["route", "rank"] if numbered else [])]
    asked = requests.where(F.col("route") == "tag").select("req_id", "route", "mid")
    dealt = placed("mid").repartition(ANSWER_PARTITIONS, "mid", "uid", "tag", "timestamp")
    all_tags = dealt.join(checked_broadcast(asked), "mid")
    mine = (
        callers(requests.where(F.col("route") == "mytag"), users)
        .select("req_id", "route", "mid", F.col("caller").alias("uid"))
        .join(placed("mid", "uid"), ["mid", "uid"], "inner")
    )
    return all_tags.select(*cols).unionByName(mine.select(*cols))


def rated_movies(requests: DataFrame, users: DataFrame, accepted: DataFrame, movies: DataFrame) -> DataFrame:
    """Per caller request, each catalogue movie the caller rated, with the caller's current score.

    Only the callers' ratings are reduced to their latest per movie.
    """
    reqs = callers(requests, users).select("req_id", F.col("caller").alias("uid"))
    latest = latest_ratings(accepted.join(checked_broadcast(reqs.select("uid").distinct()), "uid", "left_semi"))
    return (
        reqs.join(latest.select("uid", "mid", "score"), "uid", "inner")
        .join(movies.select("mid", "name"), "mid", "inner")
        .select("req_id", "mid", "name", "score")
    )

"""Cleaning of the stored tables, with rejected rows sent to a quarantine.

Each `clean_*` function returns the accepted rows in their published shape,
as a lazy projection for pipelines that only need them. Each `*_by_status`
function keeps every row with a `reason` ('accepted' or why not), so a job
can write the cleaned table and the quarantine from one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.constants import HALF_STAR_SCORES
from reelrank.functions.text import clean_text, split_trimmed, strip_ws
from reelrank.functions.timefmt import epoch_seconds
from reelrank.sources.schemas import MOVIE_TEXT_FIELDS


# ---------------------------------------------------------------- movies
def clean_movies(movies: DataFrame) -> DataFrame:
    """Movies with every text field trimmed of white space; null text becomes ''."""
    return movies.where(F.col("mid").isNotNull()).select(
        F.col("mid").cast("bigint").alias("mid"),
        *[clean_text(f).alias(f) for f in MOVIE_TEXT_FIELDS],
    )




# ---------------------------------------------------------------- ratings
def _rating_reason() -> F.Column:
    any_null = (
        F.col("uid").isNull() | F.col("mid").isNull()
        | F.col("score").isNull() | F.col("timestamp").isNull()
    )
    on_scale = F.col("score").isin(*HALF_STAR_SCORES)
    return F.when(any_null, F.lit("null_field")).when(~on_scale, F.lit("off_scale"))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Accepted ratings: no null field, a half-star score, times in seconds; repeats kept."""
    return ratings.where(_rating_reason().isNull()).select(
        "uid", "mid", "score", epoch_seconds("timestamp").alias("timestamp")
    )




def latest_ratings(accepted: DataFrame) -> DataFrame:
    """One row per (uid, mid): the latest accepted rating by timestamp, then score.

    `max` over a struct is a partial aggregate, so a hot user or movie is
    combined map-side before the shuffle.
    """
    return (
        accepted.groupBy("uid", "mid")
        .agg(F.max(F.struct("timestamp", "score")).alias("r"))
        .select("uid", "mid", F.col("r.score").alias("score"), F.col("r.timestamp").alias("timestamp"))
    )


# ---------------------------------------------------------------- tags
def _tag_reason() -> F.Column:
    any_null = (
        F.col("uid").isNull() | F.col("mid").isNull()
        | F.col("tag").isNull() | F.col("timestamp").isNull()
    )
    return F.when(any_null, F.lit("null_field")).when(strip_ws("tag") == F.lit(""), F.lit("empty_tag"))


def clean_tags(tags: DataFrame) -> DataFrame:
    """Accepted tags: trimmed non-empty text, times in seconds; repeats kept."""
    return tags.where(_tag_reason().isNull()).select(
        "uid", "mid", strip_ws("tag").alias("tag"), epoch_seconds("timestamp").alias("timestamp")
    )




# ---------------------------------------------------------------- users
def clean_users(users: DataFrame) -> DataFrame:
    """Users with the preference string split on '|' into a list; no password."""
    return users.where(F.col("uid").isNotNull()).select(
        "uid",
        "username",
        "first",
        split_trimmed("genres", "|").alias("pref_genres"),
        epoch_seconds("timestamp").alias("timestamp"),
    )




# ---------------------------------------------------------------- one-pass layout
ACCEPTED = "accepted"


def movies_by_status(movies: DataFrame) -> DataFrame:
    """Every movie row with `reason` ('accepted' or why not), in the cleaned movie schema."""
    return movies.select(
        F.col("mid").cast("bigint").alias("mid"),
        *[clean_text(f).alias(f) for f in MOVIE_TEXT_FIELDS],
        F.when(F.col("mid").isNull(), F.lit("null_mid")).otherwise(F.lit(ACCEPTED)).alias("reason"),
    )


def ratings_by_status(ratings: DataFrame) -> DataFrame:
    """Every rating row with `reason`; accepted rows in seconds, rejected rows as read."""
    reason = _rating_reason()
    return ratings.select(
        "uid", "mid", "score",
        F.when(reason.isNull(), epoch_seconds("timestamp")).otherwise(F.col("timestamp")).alias("timestamp"),
        F.coalesce(reason, F.lit(ACCEPTED)).alias("reason"),
    )


def tags_by_status(tags: DataFrame) -> DataFrame:
    """Every tag row with `reason`; accepted rows trimmed and in seconds, rejected rows as read."""
    reason = _tag_reason()
    ok = reason.isNull()
    return tags.select(
        "uid", "mid",
        F.when(ok, strip_ws("tag")).otherwise(F.col("tag")).alias("tag"),
        F.when(ok, epoch_seconds("timestamp")).otherwise(F.col("timestamp")).alias("timestamp"),
        F.coalesce(reason, F.lit(ACCEPTED)).alias("reason"),
    )


def users_by_status(users: DataFrame) -> DataFrame:
    """Every user row with `reason`, in the cleaned user schema (no password)."""
    return users.select(
        "uid", "username", "first",
        split_trimmed("genres", "|").alias("pref_genres"),
        epoch_seconds("timestamp").alias("timestamp"),
        F.when(F.col("uid").isNull(), F.lit("null_uid")).otherwise(F.lit(ACCEPTED)).alias("reason"),
    )

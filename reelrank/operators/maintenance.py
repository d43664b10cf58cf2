"""Table maintenance as set operations: upserts, appends, registrations, preference updates, deletes.

Every operator takes the current table and a batch of changes and returns
the next table, so it works the same on a whole backlog or on one
micro-batch from `foreachBatch`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.text import java_string_hash, split_trimmed
from reelrank.functions.timefmt import wall_clock_seconds
from reelrank.operators.catalog import tags_by_movie
from reelrank.operators.joins import anti_join_large, checked_broadcast


# ---------------------------------------------------------------- ratings
def change_summary(changes: DataFrame) -> DataFrame:
    """Per (uid, mid) of a change batch: last score, first timestamp and the seq range."""
    return changes.groupBy("uid", "mid").agg(
        F.max_by("score", "seq").alias("c_score"),
        F.min_by("timestamp", "seq").alias("c_ts"),
        F.min("seq").alias("c_first"),
        F.max("seq").alias("c_last"),
    )


def upsert_ratings(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge events into a table with one rating per (uid, mid), in one pass over the table.

    The score of a pair's last change (largest seq) wins; the timestamp stays
    the base one when the pair existed, else the first change's. Applying the
    same changes twice gives the same table.
    """
    keys = ["uid", "mid"]
    merged = base.select(*keys, "score", "timestamp").join(change_summary(changes), keys, "full_outer")
    return merged.select(
        *keys,
        F.coalesce(F.col("c_score"), F.col("score")).alias("score"),
        F.coalesce(F.col("timestamp"), F.col("c_ts")).alias("timestamp"),
    )


def online_changes(events: DataFrame) -> DataFrame:
    """Events in the form of the online change table, one row each."""
    return events.select("uid", "mid", "score", "timestamp", F.col("seq").alias("first_seq"), F.col("seq").alias("last_seq"))


def merge_online_changes(changes: DataFrame) -> DataFrame:
    """One row per pair touched online, from changes that may be merged already.

    It keeps the score of the largest seq and the timestamp of the smallest
    seq, so batches may arrive in any cut and a repeated batch changes nothing.
    """
    return changes.groupBy("uid", "mid").agg(
        F.max_by("score", "last_seq").alias("score"), F.min_by("timestamp", "first_seq").alias("timestamp"),
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"))


def before_online_changes(ratings: DataFrame) -> DataFrame:
    """A rating table in the form that `apply_online_changes` continues: no pair has been touched online."""
    none = F.lit(None).cast("bigint")
    return ratings.select("uid", "mid", "score", "timestamp", none.alias("first_seq"), none.alias("last_seq"))


def apply_online_changes(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """The rating table after merged changes, each pair with the seq range of its online events.

    The score of the largest seq wins. A pair's timestamp is the offline one, or else that of its
    smallest seq. Changes may come in any order and repeatedly. The table is not
    shuffled as long as the changes fit a broadcast.
    """
    keys = ["uid", "mid"]
    new = changes.select(*keys, *[F.col(c).alias(f"new_{c}") for c in ("score", "timestamp", "first_seq", "last_seq")])
    both = ratings.join(checked_broadcast(new), keys, "left")
    later = F.col("last_seq").isNull() | (F.col("new_last_seq") > F.col("last_seq"))
    touched = both.select(
        *keys,
        F.when(F.col("new_last_seq").isNotNull() & later, F.col("new_score")).otherwise(F.col("score")).alias("score"),
        F.when(F.col("new_first_seq") < F.col("first_seq"), F.col("new_timestamp")).otherwise(F.col("timestamp")).alias("timestamp"),
        # Only pairs that began online have a first seq; offline ones keep their timestamp for good.
        F.when(F.col("first_seq").isNotNull(), F.least("first_seq", "new_first_seq")).alias("first_seq"),
        F.greatest("last_seq", "new_last_seq").alias("last_seq"),
    )
    return touched.unionByName(anti_join_large(changes, ratings, keys).select(touched.columns))


# ---------------------------------------------------------------- tags
def append_tags(tags: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New tag table (every repeat kept) and the refreshed tag sets of the movies the changes touch.

    Only the touched movies' rows are re-aggregated.
    """
    new_table = tags.unionByName(changes.select(*tags.columns))
    touched = changes.select("mid").distinct()
    refreshed = tags_by_movie(new_table.join(touched, "mid", "left_semi"))
    return new_table, refreshed


# ---------------------------------------------------------------- users
def register_users(users: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide every signup request and return (decisions, accepted new users).

    Requests are taken in (signed_up_at, username, password nulls first)
    order. A request without password is rejected 'no_password'; one whose
    username exists or was accepted earlier is 'taken'; one whose hashed uid
    equals an existing or earlier accepted uid is 'uid_collision'.

    The sequential rule is evaluated set-wise: a username's first request with
    a password is its only candidate (later ones are 'taken' if it wins and
    collide like it otherwise); among candidates with the same uid the
    earliest wins. Each step is a grouped minimum joined back, so a username
    repeated many times is combined map-side.
    """
    order = F.struct(
        F.col("signed_up_at"), F.col("username"), F.col("password").isNotNull(), F.col("password")
    )
    reqs = signups.withColumn("req_uid", java_string_hash("username").cast("bigint")).withColumn("ord", order)
    # Identical requests share an order key; number them so only one can win.
    reqs = reqs.withColumn("dup", F.row_number().over(Window.partitionBy("ord").orderBy(F.lit(1))))
    existing_names = users.select(F.col("username").alias("username"), F.lit(True).alias("name_exists"))
    existing_uids = users.select(F.col("uid").alias("req_uid"), F.lit(True).alias("uid_exists"))
    with_pw = reqs.where(F.col("password").isNotNull())
    first_valid = with_pw.groupBy("username").agg(F.min("ord").alias("first_ord"), F.first("req_uid").alias("req_uid"))
    cand = (
        first_valid.join(existing_names, "username", "left_anti")
        .join(existing_uids, "req_uid", "left_anti")
    )
    winners = cand.groupBy("req_uid").agg(F.min(F.struct("first_ord", "username")).alias("w")).select(
        F.col("w.username").alias("username"), F.col("w.first_ord").alias("win_ord")
    )
    decided = (
        reqs.join(existing_names, "username", "left")
        .join(existing_uids, "req_uid", "left")
        .join(winners, "username", "left")
    )
    reason = (
        F.when(F.col("password").isNull(), F.lit("no_password"))
        .when(F.col("name_exists"), F.lit("taken"))
        .when(F.col("win_ord").isNotNull() & ((F.col("ord") > F.col("win_ord")) | (F.col("dup") > 1)), F.lit("taken"))
        .when(F.col("win_ord").isNotNull(), F.lit(None).cast("string"))
        .otherwise(F.lit("uid_collision"))
    )
    out = decided.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    decisions = out.select(
        "username", "signed_up_at", "accepted",
        F.when(F.col("accepted"), F.col("req_uid")).alias("uid"), "reason",
    )
    new_users = out.where(F.col("accepted")).select(
        F.col("req_uid").alias("uid"), "username", F.lit(True).alias("first"),
        F.array().cast("array<string>").alias("pref_genres"),
        wall_clock_seconds("signed_up_at").alias("timestamp"),
    )
    return decisions, new_users


def add_preferences(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Append each user's submitted genres, in submission order, and clear `first` for submitters.

    Submissions are ordered by (updated_at, genres with nulls first); each
    is split on ',' with pieces trimmed and empty ones dropped.
    """
    subs = updates.join(users.select("username", "uid"), "username", "inner").select(
        "uid",
        F.struct(
            F.col("updated_at").alias("t"), F.col("genres").isNotNull().alias("has"),
            F.coalesce(F.col("genres"), F.lit("")).alias("g"),
            split_trimmed("genres", ",").alias("pieces"),
        ).alias("sub"),
    )
    per_user = subs.groupBy("uid").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list("sub")), lambda s: s["pieces"])).alias("added")
    )
    j = users.join(per_user, "uid", "left")
    return j.select(
        "uid", "username",
        F.when(F.col("added").isNotNull(), F.lit(False)).otherwise(F.col("first")).alias("first"),
        F.when(F.col("added").isNotNull(), F.concat("pref_genres", "added")).otherwise(F.col("pref_genres")).alias("pref_genres"),
    )


# ---------------------------------------------------------------- deletes
def delete_rows(table: DataFrame, keys: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Rows of `table` whose key matches no row of `keys`; nothing cascades to other tables."""
    return table.join(keys.select(*key_cols).distinct(), list(key_cols), "left_anti")


def mark_orphans(table: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `no_user` and `no_movie`: the row's uid is not among the users, its mid not among the movies.

    A null id belongs to nobody. A table without the column has false there. Repeated rows stay.
    """
    columns = table.columns
    for column, owners, flag in (("uid", users, "no_user"), ("mid", movies, "no_movie")):
        if column in columns:
            known = owners.select(column, F.lit(True).alias("known")).distinct()
            table = table.join(checked_broadcast(known), column, "left").withColumn(flag, F.col("known").isNull()).drop("known")
        else:
            table = table.withColumn(flag, F.lit(False))
    return table.select(*columns, "no_user", "no_movie")

"""Table maintenance jobs: rating upserts, tag appends, registrations, preference updates."""

from __future__ import annotations

import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.constants import ONLINE_TAGS_FROM
from reelrank.operators import catalog
from reelrank.operators import maintenance as mt
from reelrank.plans import inputs
from reelrank.plans.realtime import PAYLOADS_SQL, events
from reelrank.plans.sql_common import CLEAN_TAGS, CLEAN_USERS, LATEST_RATINGS
from reelrank.sources.tables import latest_version, publish, replace_by_key, table_exists, table_path, write_by_key, write_table, write_version


def upsert_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the log's rating events into the current ratings and publish the result as a new version.

    The version number is one above the latest published one; the merge is
    idempotent, so replaying the same events gives an equal table.
    """
    out = out_dir or table_path(spark, "maintenance", "ratings")
    merged = mt.upsert_ratings(inputs.latest_ratings(spark, data_dir), events(spark, data_dir))
    current = latest_version(spark, out)
    return write_version(merged, out, 0 if current is None else current + 1)


UPSERT_RATINGS_SQL = f"""WITH {LATEST_RATINGS}, {PAYLOADS_SQL[1:]},
ch AS (SELECT uid, mid, arg_max(score, seq) AS c_score, arg_min("timestamp", seq) AS c_ts FROM ev GROUP BY uid, mid)
SELECT coalesce(l.uid, ch.uid) AS uid, coalesce(l.mid, ch.mid) AS mid,
       coalesce(ch.c_score, l.score) AS score, coalesce(l."timestamp", ch.c_ts) AS "timestamp"
FROM latest l FULL OUTER JOIN ch ON ch.uid = l.uid AND ch.mid = l.mid"""


def append_tags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the online tags (2025 on) to the older ones and refresh the touched movies' tag sets.

    Writes the new tag table, and replaces the search documents of the touched
    movies in place; returns the refreshed (mid, tags) rows. The documents are
    written whole only where there are none yet.
    """
    out = out_dir or table_path(spark, "maintenance")
    tags = inputs.tags(spark, data_dir)
    base = tags.where(F.col("timestamp") < ONLINE_TAGS_FROM)
    changes = tags.where(F.col("timestamp") >= ONLINE_TAGS_FROM)
    new_table, refreshed = mt.append_tags(base, changes)
    publish(new_table, f"{out}/tags")
    refreshed = publish(refreshed, f"{out}/touched_tag_sets")
    # The documents outlive this run, so those of another site must not be taken for them.
    site = hashlib.sha1(data_dir.encode()).hexdigest()[:16]
    movies, path = inputs.movies(spark, data_dir), f"{out}/search_documents/{site}"
    if not table_exists(spark, path):
        write_by_key(catalog.movies_with_tags(movies, catalog.tags_by_movie(base)), path, "mid")
    replace_by_key(movies.join(refreshed, "mid"), path, "mid")
    return refreshed


APPEND_TAGS_SQL = f"""WITH {CLEAN_TAGS}
SELECT mid, array_to_string(list_sort(list(DISTINCT tag)), '|') AS tags FROM clean_tags
WHERE mid IN (SELECT mid FROM clean_tags WHERE "timestamp" >= 1735689600) GROUP BY mid"""


def register_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decide every signup request and publish the user table with the accepted accounts appended."""
    out = out_dir or table_path(spark, "maintenance")
    users = inputs.users(spark, data_dir)
    decisions, new_users = mt.register_users(users, inputs.raw(spark, data_dir, "signups"))
    decisions = publish(decisions, f"{out}/signup_decisions")
    accepted = decisions.where("accepted").select("uid", "username", "signed_up_at")
    appended = new_users.join(accepted.select("uid"), "uid", "left_semi")
    publish(users.unionByName(appended), f"{out}/users_registered")
    return decisions


def add_preferences(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every preference submission and publish the updated users."""
    out = out_dir or table_path(spark, "maintenance")
    updated = mt.add_preferences(inputs.users(spark, data_dir), inputs.raw(spark, data_dir, "pref_updates"))
    return publish(updated, f"{out}/users_with_preferences")


ADD_PREFERENCES_SQL = f"""WITH {CLEAN_USERS},
subs AS (
  SELECT u.uid, p.updated_at, p.genres,
         list_filter(list_transform(string_split(coalesce(p.genres, ''), ','),
                     lambda x: regexp_replace(x, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')), lambda x: x <> '') AS pieces
  FROM pref_updates p JOIN clean_users u ON u.username = p.username),
agg AS (SELECT uid, flatten(list(pieces ORDER BY updated_at, genres NULLS FIRST)) AS added FROM subs GROUP BY uid)
SELECT u.uid, u.username, CASE WHEN a.uid IS NOT NULL THEN false ELSE u."first" END AS "first",
       CASE WHEN a.uid IS NOT NULL THEN list_concat(u.pref_genres, a.added) ELSE u.pref_genres END AS pref_genres
FROM clean_users u LEFT JOIN agg a ON a.uid = u.uid"""


DELETE_KEYS = {
    "movies": ["mid"],
    "ratings": ["uid", "mid"],
    "tags": ["uid", "mid", "tag"],
    "users": ["username"],
}


def delete_rows(spark: SparkSession, tables: dict[str, DataFrame], keys: dict[str, DataFrame],
                out_dir: str | None = None) -> DataFrame:
    """Delete a batch of keys from each table, without cascading; publish each table's next version.

    Tags are keyed by (uid, mid, tag) and every matching row goes. Returns
    (table, rows_before, rows_deleted, rows_after) per table.
    """
    out = out_dir or table_path(spark, "maintenance", "deletes")
    summary = []
    for name, table in tables.items():
        kept = mt.delete_rows(table, keys[name], DELETE_KEYS[name])
        path = f"{out}/{name}"
        current = latest_version(spark, path)
        written = write_version(kept, path, 0 if current is None else current + 1)
        summary.append(
            table.agg(F.count(F.lit(1)).alias("rows_before")).crossJoin(
                written.agg(F.count(F.lit(1)).alias("rows_after"))
            ).select(F.lit(name).alias("table"), "rows_before",
                     (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"), "rows_after")
        )
    result = summary[0]
    for s in summary[1:]:
        result = result.unionByName(s)
    return result


OWNED_TABLES = ("ratings", "tags", "user_factors", "movie_factors")


def purge_orphans(tables: dict[str, DataFrame], users: DataFrame, movies: DataFrame, out: str) -> DataFrame:
    """Split each table in one pass into `<out>/<name>/orphan=false`, the cleaned table, and `orphan=true`, the quarantine.

    Returns (`source`, `uid`, `mid`, `removed`, `no_user`, `no_movie`) per owner that is gone.
    """
    found = []
    for name, table in tables.items():
        marked = mt.mark_orphans(table, users, movies).withColumn("orphan", F.col("no_user") | F.col("no_movie"))
        write_table(marked, f"{out}/{name}", ["orphan"])
        # Read with its schema, as an empty table leaves no file that could tell it.
        gone = marked.sparkSession.read.schema(marked.schema).parquet(f"{out}/{name}").where("orphan")
        ids = [F.col(c) if c in table.columns else F.lit(None).cast("bigint").alias(c) for c in ("uid", "mid")]
        found.append(gone.select(F.lit(name).alias("source"), *ids, "no_user", "no_movie"))
    return functools.reduce(DataFrame.unionByName, found).groupBy("source", "uid", "mid", "no_user", "no_movie").agg(
        F.count("*").alias("removed")).select("source", "uid", "mid", "removed", "no_user", "no_movie")


def purge_orphans_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take ratings, tags and vectors of deleted users and movies out of the tables, so that models stop learning from them.

    The tables are taken as they are stored, unusable values and repeats included.
    """
    tables = {name: inputs.raw(spark, data_dir, name) for name in OWNED_TABLES}
    users, movies = inputs.raw(spark, data_dir, "users"), inputs.raw(spark, data_dir, "movies")
    return purge_orphans(tables, users, movies, out_dir or table_path(spark, "maintenance", "purged"))


PURGE_ORPHANS_SQL = """WITH owned AS (
  SELECT 'ratings' AS source, uid, mid, true AS has_user, true AS has_movie FROM ratings UNION ALL
  SELECT 'tags', uid, mid, true, true FROM tags UNION ALL
  SELECT 'user_factors', uid, NULL, true, false FROM user_factors UNION ALL
  SELECT 'movie_factors', NULL, mid, false, true FROM movie_factors),
marked AS (SELECT source, uid, mid,
  has_user AND NOT EXISTS (SELECT 1 FROM users u WHERE u.uid = owned.uid) AS no_user,
  has_movie AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.mid = owned.mid) AS no_movie FROM owned)
SELECT source, uid, mid, count(*) AS removed, no_user, no_movie FROM marked WHERE no_user OR no_movie GROUP BY ALL"""

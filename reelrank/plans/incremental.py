"""Recommendations between two trainings: new lists for the users whose ratings changed, all others untouched."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.constants import HALF_STAR_SCORES, USER_RECS_SIZE
from reelrank.operators import collaborative as cf
from reelrank.operators import maintenance as mt
from reelrank.operators import realtime as rt
from reelrank.plans import factors, inputs
from reelrank.plans.realtime import events
from reelrank.sources.tables import latest_version, materialize, publish, read_version, table_path, write_version


def incremental_recommender_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = USER_RECS_SIZE) -> DataFrame:
    """Give new users and users with online ratings a list of their best `k` movies; returns these lists.

    Their vectors are fitted anew to the stored movie vectors, from their current scores on
    the half-star scale. The table of all users' lists starts from the stored user vectors; each run writes its
    next version, in which only the refreshed users' lists are replaced, or cleared when empty.
    """
    out = out_dir or table_path(spark, "incremental")
    online, movies = events(spark, data_dir), inputs.movie_factors(spark, data_dir).where("features is not null")
    ratings = mt.upsert_ratings(inputs.latest_ratings(spark, data_dir), online)
    current = materialize(ratings.where(F.col("score").isin(*HALF_STAR_SCORES)).join(movies, "mid", "left_semi").select("uid", "mid", "score"))
    users, trained = current.select("uid").distinct(), inputs.user_factors(spark, data_dir).where("features is not null")
    refreshed = materialize(users.join(online, "uid", "left_semi").union(users.join(trained, "uid", "left_anti")).distinct())
    vectors = materialize(cf.fit_users(current.join(refreshed, "uid", "left_semi"), movies))
    lists = publish(cf.user_recs(current, vectors, movies, k), f"{out}/refreshed_lists")
    # The table outlives this run, so that of another site must not be taken for it.
    table = f"{out}/user_recs/{hashlib.sha1(data_dir.encode()).hexdigest()[:16]}"
    last = latest_version(spark, table)
    # Lists that this run replaces are not computed from the old vectors first.
    stored = factors.user_recs_from_factors(spark, data_dir, k, refreshed) if last is None else read_version(spark, table, last)
    write_version(rt.replace_user_recs(stored, refreshed, lists), table, 0 if last is None else last + 1)
    return lists

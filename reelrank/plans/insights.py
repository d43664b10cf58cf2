"""Audience insights for the site's editors: users' genre tastes and the month's popular tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.timefmt import utc_yearmonth
from reelrank.operators import stats
from reelrank.operators.joins import checked_broadcast
from reelrank.operators.ranking import number_rows, top_k
from reelrank.plans import inputs
from reelrank.plans.sql_common import ACCEPTED_RATINGS, AVERAGES, CLEAN_MOVIES, CLEAN_TAGS, LATEST_RATINGS
from reelrank.plans.statistics import LABELS_SQL


def user_taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's mix of genre labels, weighted by the user's current scores.

    For every (user, label) over the user's current ratings of catalogue movies
    that carry the label: `movies` rated, `weight` = sum of their scores, and
    `share` = weight over the user's total weight across labels; `rank` orders
    a user's labels by share (then label). A better cold-start list can start
    from the top labels instead of a declared preference.
    """
    members = checked_broadcast(stats.genre_membership(inputs.movies(spark, data_dir)))
    rated = inputs.latest_ratings(spark, data_dir).join(members, "mid")
    per_genre = rated.groupBy("uid", "genre").agg(
        F.count(F.lit(1)).alias("movies"), F.sum("score").alias("weight")
    )
    totals = per_genre.groupBy("uid").agg(F.sum("weight").alias("total"))
    shared = per_genre.join(totals, "uid").withColumn("share", F.col("weight") / F.col("total"))
    return top_k(shared, ["uid"], [F.desc("share"), F.asc("genre")], None).select(
        "uid", "genre", "movies", "weight", "share", F.col("rank").cast("int").alias("rank")
    )


USER_TASTE_PROFILE_SQL = f"""WITH {LATEST_RATINGS}, {CLEAN_MOVIES[1:]},
members AS (SELECT mid, genre FROM clean_movies, (SELECT unnest({LABELS_SQL}) AS genre) l
            WHERE contains(lower(genres), lower(genre))),
pg AS (SELECT l.uid, m.genre, count(*) AS movies, sum(l.score) AS weight FROM latest l JOIN members m ON m.mid = l.mid
       GROUP BY l.uid, m.genre),
t AS (SELECT uid, sum(weight) AS total FROM pg GROUP BY uid)
SELECT pg.uid, genre, movies, weight, weight / total AS share,
       CAST(row_number() OVER (PARTITION BY pg.uid ORDER BY weight / total DESC, genre) AS INTEGER) AS rank
FROM pg JOIN t ON t.uid = pg.uid"""


def tag_popularity(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The `n` most used tags of every calendar month (UTC), with how many users used them.

    Tags are the accepted, trimmed tag texts (case kept); `uses` counts tag rows,
    repeats included, and `users` the distinct users; ties by tag text.
    """
    tags = inputs.tags(spark, data_dir).withColumn("yearmonth", utc_yearmonth("timestamp"))
    per_tag = tags.groupBy("yearmonth", "tag").agg(
        F.count(F.lit(1)).alias("uses"), F.count_distinct("uid").alias("users")
    )
    return top_k(per_tag, ["yearmonth"], [F.desc("uses"), F.asc("tag")], n).select(
        "yearmonth", F.col("rank").cast("int").alias("rank"), "tag", "uses", "users"
    )


TAG_POPULARITY_SQL = f"""WITH {CLEAN_TAGS},
t AS (SELECT CAST(year(to_timestamp("timestamp") AT TIME ZONE 'UTC') * 100
                  + month(to_timestamp("timestamp") AT TIME ZONE 'UTC') AS INTEGER) AS yearmonth, tag, uid FROM clean_tags),
p AS (SELECT yearmonth, tag, count(*) AS uses, count(DISTINCT uid) AS users FROM t GROUP BY yearmonth, tag),
r AS (SELECT *, row_number() OVER (PARTITION BY yearmonth ORDER BY uses DESC, tag) AS rank FROM p)
SELECT yearmonth, CAST(rank AS INTEGER) AS rank, tag, uses, users FROM r WHERE rank <= 10"""


def tag_genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags of every calendar month (UTC) within each genre label, most used first.

    A tag row counts once under each label of its movie; repeats count. Tags of
    movies without a label or outside the catalogue drop out.
    """
    members = checked_broadcast(stats.genre_membership(inputs.movies(spark, data_dir)))
    # Counting per movie first keeps a much-tagged movie from multiplying its rows by its labels.
    per_movie = inputs.tags(spark, data_dir).groupBy("mid", utc_yearmonth("timestamp").alias("yearmonth"), "tag").count()
    uses = per_movie.join(members, "mid").groupBy("yearmonth", "genre", "tag").agg(F.sum("count").alias("uses"))
    return top_k(uses, ["yearmonth", "genre"], [F.desc("uses"), F.asc("tag")], None).select(
        "yearmonth", "genre", "tag", "uses", F.col("rank").cast("int").alias("rank")
    )


TAG_GENRE_POPULARITY_SQL = f"""WITH {CLEAN_TAGS}, {CLEAN_MOVIES[1:]},
members AS (SELECT mid, genre FROM clean_movies, (SELECT unnest({LABELS_SQL}) AS genre) l
            WHERE contains(lower(genres), lower(genre))),
t AS (SELECT CAST(year(to_timestamp("timestamp") AT TIME ZONE 'UTC') * 100
                  + month(to_timestamp("timestamp") AT TIME ZONE 'UTC') AS INTEGER) AS yearmonth, genre, tag
      FROM clean_tags c JOIN members m ON m.mid = c.mid),
u AS (SELECT yearmonth, genre, tag, count(*) AS uses FROM t GROUP BY yearmonth, genre, tag)
SELECT *, CAST(row_number() OVER (PARTITION BY yearmonth, genre ORDER BY uses DESC, tag) AS INTEGER) AS rank FROM u"""


def movie_activity_dashboard(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Ratings and average score of every movie over the `days` days up to each day with a rating (UTC).

    Ratings whose time lies beyond Spark's dates have no day and are left out.
    """
    day = F.floor(F.col("timestamp") / 86400).try_cast("int")
    daily = inputs.accepted_ratings(spark, data_dir).where(day.isNotNull()).groupBy("mid", day.alias("n")).agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("score").alias("total"))
    span = Window.partitionBy("mid").orderBy("n").rangeBetween(1 - days, 0)
    return daily.select("mid", F.date_from_unix_date("n").alias("day"), F.sum("ratings").over(span).alias("count"),
                        (F.sum("total").over(span) / F.sum("ratings").over(span)).alias("avg"))


MOVIE_ACTIVITY_DASHBOARD_SQL = f"""WITH {ACCEPTED_RATINGS},
r AS (SELECT mid, CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE) AS day, score FROM accepted),
d AS (SELECT mid, day, count(*) AS n, sum(score) AS total FROM r GROUP BY mid, day)
SELECT a.mid, a.day, CAST(sum(b.n) AS BIGINT) AS count, sum(b.total) / sum(b.n) AS avg
FROM d a JOIN d b ON b.mid = a.mid AND b.day BETWEEN a.day - 29 AND a.day GROUP BY a.mid, a.day"""


def newest_by_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole catalogue by real release date, latest first; movies without a valid date follow at the end."""
    dated = [F.when(F.col("issue").rlike(shape), F.try_to_timestamp("issue", F.lit(form)).cast("date"))
             for shape, form in ((r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
                                 (r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z", "MM/dd/yyyy"))]
    movies = inputs.movies(spark, data_dir).select("mid", F.coalesce(*dated).alias("released"))
    averages = stats.average_scores(inputs.accepted_ratings(spark, data_dir))
    ranked = number_rows(movies, [F.desc_nulls_last("released"), F.asc("mid")], "rank")
    return ranked.join(averages, "mid", "left").select("rank", "mid", "released", F.coalesce("avg", F.lit(0.0)).alias("avg"))


NEWEST_BY_RELEASE_DATE_SQL = f"""WITH {CLEAN_MOVIES}, {ACCEPTED_RATINGS[1:]}, {AVERAGES[1:]},
d AS (SELECT mid, CASE WHEN regexp_full_match(issue, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(issue, '%Y-%m-%d')
                       WHEN regexp_full_match(issue, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(issue, '%m/%d/%Y')
                  END::DATE AS released FROM clean_movies)
SELECT CAST(row_number() OVER (ORDER BY released DESC NULLS LAST, d.mid) AS INTEGER) AS rank, d.mid, released,
       coalesce(a.avg, 0.0) AS avg FROM d LEFT JOIN averages a ON a.mid = d.mid"""

"""Popularity statistics: counts, monthly counts, averages, per-genre and global top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import stats
from reelrank.plans import inputs
from reelrank.plans.sql_common import ACCEPTED_RATINGS, AVERAGES, CLEAN_MOVIES, LATEST_RATINGS
from reelrank.sources.tables import publish, table_path, write_table

LABELS_SQL = "['Action','Adventure','Animation','Comedy','Crime','Documentary','Drama','Family','Fantasy','Foreign','History','Horror','Music','Mystery','Romance','Science','Tv','Thriller','War','Western']"


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (uid, mid): the latest accepted row by timestamp, then score."""
    return inputs.latest_ratings(spark, data_dir)


LATEST_RATINGS_SQL = f"WITH {LATEST_RATINGS} SELECT uid, mid, score, \"timestamp\" FROM latest"


def rating_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted rating as (mid, score, yearmonth in UTC)."""
    return stats.rating_months(inputs.accepted_ratings(spark, data_dir))


RATING_MONTHS_SQL = f"""WITH {ACCEPTED_RATINGS}
SELECT mid, score, CAST(year(to_timestamp("timestamp") AT TIME ZONE 'UTC') * 100
                        + month(to_timestamp("timestamp") AT TIME ZONE 'UTC') AS INTEGER) AS yearmonth
FROM accepted"""


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of accepted ratings per movie, repeats counted."""
    return stats.rating_counts(inputs.accepted_ratings(spark, data_dir))


RATING_COUNTS_SQL = f"WITH {ACCEPTED_RATINGS} SELECT mid, count(*) AS count FROM accepted GROUP BY mid"


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of accepted ratings per movie and UTC calendar month."""
    return stats.monthly_rating_counts(inputs.accepted_ratings(spark, data_dir))


MONTHLY_RATING_COUNTS_SQL = f"""WITH {ACCEPTED_RATINGS},
months AS (SELECT mid, CAST(year(to_timestamp("timestamp") AT TIME ZONE 'UTC') * 100
                        + month(to_timestamp("timestamp") AT TIME ZONE 'UTC') AS INTEGER) AS yearmonth FROM accepted)
SELECT yearmonth, mid, count(*) AS count FROM months GROUP BY yearmonth, mid"""


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean accepted score per rated movie."""
    return stats.average_scores(inputs.accepted_ratings(spark, data_dir))


AVERAGE_SCORES_SQL = f"WITH {ACCEPTED_RATINGS} SELECT mid, avg(score) AS avg FROM accepted GROUP BY mid"


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and movies that have an accepted rating: the factor model's universe."""
    return stats.distinct_ids(inputs.accepted_ratings(spark, data_dir))


DISTINCT_IDS_SQL = f"""WITH {ACCEPTED_RATINGS}
SELECT DISTINCT 'user' AS kind, uid AS id FROM accepted
UNION ALL SELECT DISTINCT 'movie' AS kind, mid AS id FROM accepted"""


def genre_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies assigned to the twenty genre labels by case-insensitive substring."""
    return stats.genre_membership(inputs.movies(spark, data_dir))


GENRE_MEMBERSHIP_SQL = f"""WITH {CLEAN_MOVIES}
SELECT mid, genre FROM clean_movies, (SELECT unnest({LABELS_SQL}) AS genre) l
WHERE contains(lower(genres), lower(genre))"""


def genre_top_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten best-rated movies of every genre label."""
    return stats.genre_top_movies(
        inputs.movies(spark, data_dir), stats.average_scores(inputs.accepted_ratings(spark, data_dir)), k
    )


GENRE_TOP_MOVIES_SQL = f"""WITH {ACCEPTED_RATINGS}, {AVERAGES}, {CLEAN_MOVIES[1:]},
members AS (
  SELECT genre, m.mid, a.avg FROM clean_movies m JOIN averages a ON a.mid = m.mid,
       (SELECT unnest({LABELS_SQL}) AS genre) l
  WHERE contains(lower(m.genres), lower(genre))),
ranked AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg DESC, mid) AS rank FROM members)
SELECT genre, CAST(rank AS INTEGER) AS rank, mid, avg FROM ranked WHERE rank <= 10"""


def most_rated(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Global top movies by number of accepted ratings."""
    return stats.most_rated(rating_counts(spark, data_dir), n)


MOST_RATED_SQL = f"""WITH {ACCEPTED_RATINGS},
c AS (SELECT mid, count(*) AS count FROM accepted GROUP BY mid)
SELECT CAST(row_number() OVER (ORDER BY count DESC, mid) AS INTEGER) AS rank, mid, count
FROM c ORDER BY count DESC, mid LIMIT 10"""


def hot_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Monthly counts, latest month first, then by count."""
    return stats.hot_movies(monthly_rating_counts(spark, data_dir), n)


HOT_MOVIES_SQL = f"""WITH {ACCEPTED_RATINGS},
months AS (SELECT mid, CAST(year(to_timestamp("timestamp") AT TIME ZONE 'UTC') * 100
                        + month(to_timestamp("timestamp") AT TIME ZONE 'UTC') AS INTEGER) AS yearmonth FROM accepted),
c AS (SELECT yearmonth, mid, count(*) AS count FROM months GROUP BY yearmonth, mid)
SELECT CAST(row_number() OVER (ORDER BY yearmonth DESC, count DESC, mid) AS INTEGER) AS rank, yearmonth, mid, count
FROM c ORDER BY yearmonth DESC, count DESC, mid LIMIT 10"""


def new_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Newest movies by release text, with their average score."""
    return stats.new_movies(
        inputs.movies(spark, data_dir), stats.average_scores(inputs.accepted_ratings(spark, data_dir)), n
    )


NEW_MOVIES_SQL = f"""WITH {ACCEPTED_RATINGS}, {AVERAGES}, {CLEAN_MOVIES[1:]},
head AS (SELECT mid, issue FROM clean_movies ORDER BY issue DESC, mid LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY issue DESC, h.mid) AS INTEGER) AS rank, h.mid, issue, coalesce(a.avg, 0.0) AS avg
FROM head h LEFT JOIN averages a ON a.mid = h.mid"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating user's count of accepted ratings at each half-star value."""
    return stats.rating_histogram(inputs.accepted_ratings(spark, data_dir))


RATING_HISTOGRAM_SQL = f"""WITH {ACCEPTED_RATINGS},
u AS (SELECT DISTINCT uid FROM accepted),
bins AS (SELECT unnest([0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]) AS bin)
SELECT u.uid, bins.bin, count(a.uid) AS count
FROM u CROSS JOIN bins LEFT JOIN accepted a ON a.uid = u.uid AND a.score = bins.bin
GROUP BY u.uid, bins.bin"""


def approx_distinct_raters(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct raters per movie with HyperLogLog++ sketches (relative error `rsd`).

    The sketches merge map-side, so a movie rated by a third of all users costs
    one fixed-size register array per task, not a set of its raters. At
    rsd 0.02 a sketch is 4096 registers (about 3 KB per movie and task), and
    5% is about three standard errors.
    """
    accepted = inputs.accepted_ratings(spark, data_dir)
    return accepted.groupBy("mid").agg(
        F.approx_count_distinct("uid", rsd).cast("bigint").alias("raters")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile score per movie, with the exact count.

    percentile_approx keeps a bounded quantile summary per group (error about
    1/accuracy of the group size) and merges summaries map-side.
    """
    accepted = inputs.accepted_ratings(spark, data_dir)
    return accepted.groupBy("mid").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("q"),
    ).select("mid", "count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def statistics_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write rating counts, monthly counts, averages and the per-genre top ten; return the top ten.

    The rating table is scanned once: the monthly table keeps each
    (month, movie)'s count and score sum, and the per-movie counts and
    averages are rolled up from it (half-star sums are exact in double
    precision). The genre ranking reads the published averages back.
    """
    out = out_dir or table_path(spark, "statistics")
    accepted = inputs.accepted_ratings(spark, data_dir)
    monthly = publish(
        stats.rating_months(accepted).groupBy("yearmonth", "mid").agg(
            F.count(F.lit(1)).alias("count"), F.sum("score").alias("score_sum")
        ),
        f"{out}/monthly_partials",
    )
    write_table(monthly.select("yearmonth", "mid", "count"), f"{out}/rate_more_recently_movies")
    per_movie = monthly.groupBy("mid").agg(F.sum("count").alias("count"), F.sum("score_sum").alias("score_sum"))
    write_table(per_movie.select("mid", "count"), f"{out}/rate_more_movies")
    avgs = publish(per_movie.select("mid", (F.col("score_sum") / F.col("count")).alias("avg")), f"{out}/average_movies")
    top = stats.genre_top_movies(inputs.movies(spark, data_dir), avgs)
    return publish(top, f"{out}/genres_top_movies")


STATISTICS_JOB_SQL = GENRE_TOP_MOVIES_SQL

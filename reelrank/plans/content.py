"""Content-based queries: genre tokens, genre TF-IDF and the content similarity job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import content
from reelrank.plans import inputs
from reelrank.plans.sql_common import CLEAN_MOVIES, WS
from reelrank.sources.tables import publish, table_path


def genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's genre text as a list of lower-case words."""
    return content.genre_tokens(inputs.movies(spark, data_dir))


GENRE_TOKENS_SQL = f"""WITH {CLEAN_MOVIES}
SELECT mid, list_filter(regexp_split_to_array(lower(replace(genres, '|', ' ')), '{WS}+'), lambda t: t <> '') AS tokens
FROM clean_movies"""

BUCKETS_SQL = """
buckets AS (SELECT * FROM (VALUES ('animation', 3), ('foreign', 6), ('fantasy', 9), ('mystery', 9),
  ('documentary', 12), ('science', 13), ('fiction', 14), ('horror', 16), ('war', 19), ('music', 20),
  ('western', 24), ('romance', 26), ('crime', 31), ('comedy', 32), ('action', 33), ('adventure', 33),
  ('thriller', 36), ('movie', 39), ('history', 43), ('drama', 44), ('family', 47), ('tv', 47)) b(tok, bucket))"""

TFIDF_SQL_BODY = f"""{CLEAN_MOVIES},
toks AS (SELECT mid, unnest(list_filter(regexp_split_to_array(lower(replace(genres, '|', ' ')), '{WS}+'), lambda t: t <> '')) AS tok
         FROM clean_movies),
{BUCKETS_SQL[1:]},
tf AS (SELECT mid, bucket, CAST(count(*) AS INTEGER) AS tf FROM toks JOIN buckets USING (tok) GROUP BY mid, bucket),
dfq AS (SELECT bucket, count(*) AS df FROM tf GROUP BY bucket),
n AS (SELECT count(*) AS n FROM clean_movies),
tfidf AS (SELECT mid, CAST(bucket AS INTEGER) AS bucket, tf, tf * ln((n + 1) / (df + 1)) AS weight
          FROM tf JOIN dfq USING (bucket), n)"""


def genre_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of each movie's genre words in 50 hash buckets."""
    return content.genre_tfidf(inputs.movies(spark, data_dir))


GENRE_TFIDF_SQL = f"WITH {TFIDF_SQL_BODY} SELECT * FROM tfidf"


def content_recommender_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish and return movie pairs with genre TF-IDF cosine above 0.6, ranked per movie."""
    out = out_dir or table_path(spark, "content")
    return publish(content.content_recs(inputs.movies(spark, data_dir)), f"{out}/content_movie_recs")


CONTENT_RECOMMENDER_JOB_SQL = f"""WITH {TFIDF_SQL_BODY},
norms AS (SELECT mid, sqrt(sum(weight * weight)) AS nrm FROM tfidf GROUP BY mid HAVING sum(weight * weight) > 0),
dots AS (SELECT a.mid AS src_mid, b.mid AS mid, sum(a.weight * b.weight) AS d
         FROM tfidf a JOIN tfidf b ON a.bucket = b.bucket AND a.mid <> b.mid GROUP BY a.mid, b.mid),
p AS (SELECT src_mid, dots.mid, d / (na.nrm * nb.nrm) AS score FROM dots
      JOIN norms na ON na.mid = dots.src_mid JOIN norms nb ON nb.mid = dots.mid)
SELECT src_mid, mid, score, CAST(row_number() OVER (PARTITION BY src_mid ORDER BY round(score, 9) DESC, mid) AS INTEGER) AS rank
FROM p WHERE score > 0.6"""

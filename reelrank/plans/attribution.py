"""Where ratings and recommendations come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import collaborative as cf
from reelrank.operators.asof import asof_join
from reelrank.operators.ranking import SCORE_DIGITS
from reelrank.operators.realtime import distinct_events
from reelrank.plans import inputs
from reelrank.plans.factors import ITEM_SIMILARITY_SQL_BODY, USER_RECS_FROM_FACTORS_SQL
from reelrank.plans.realtime import PAYLOADS_SQL, events
from reelrank.plans.sql_common import LATEST_RATINGS
from reelrank.sources.tables import materialize

DAY = 86_400_000_000  # microseconds


def rating_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and average score of online ratings by the route of the user's last request before each.

    Ratings of unknown users, and those without an earlier request, count under 'none'.
    """
    names = inputs.users(spark, data_dir).select("uid", "username")
    rated = distinct_events(events(spark, data_dir)).join(names, "uid", "left").select(
        "username", "score", (F.col("timestamp") * 1_000_000).alias("rated_at"))
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("requested_at").cast("timestamp_ntz"))
    requests = inputs.requests(spark, data_dir).select("username", "req_id", "route", micros.alias("asked_at"))
    traced = asof_join(rated, requests, ["username"], "rated_at", "asked_at", "req_id", ["route"], DAY)
    return traced.groupBy(F.coalesce("route", F.lit("none")).alias("route")).agg(F.count("*").alias("ratings"), F.avg("score").alias("avg"))


RATING_ATTRIBUTION_SQL = f"""WITH {PAYLOADS_SQL[1:]},
e AS (SELECT uid, mid, score, "timestamp" AS ts, min(seq) AS seq FROM ev GROUP BY ALL),
c AS (SELECT e.seq, e.score, arg_max(r.route, (r.requested_at, r.req_id)) AS route
      FROM e LEFT JOIN users u ON u.uid = e.uid
      LEFT JOIN api_requests r ON r.username = u.username AND epoch_us(r.requested_at) <= e.ts * 1000000
      GROUP BY e.seq, e.score)
SELECT coalesce(route, 'none') AS route, count(*) AS ratings, avg(score) AS avg FROM c GROUP BY 1"""


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every offline recommendation, the liked movie that resembles it most, or null.

    Recommendations meet the user's liked movies first and only these pairs are looked up in the
    similarity graph, whose long neighbour lists are thus never multiplied with the users.
    """
    accepted, vectors = inputs.accepted_ratings(spark, data_dir), inputs.movie_factors(spark, data_dir)
    recs = materialize(cf.user_recs(accepted, inputs.user_factors(spark, data_dir), vectors).select("uid", "rank", "mid"))  # used twice
    liked = inputs.latest_ratings(spark, data_dir).where("score > 3").select("uid", F.col("mid").alias("because_mid"))
    near = cf.item_similarity(vectors).select(F.col("src_mid").alias("mid"), F.col("mid").alias("because_mid"), F.col("score").alias("similarity"))
    best = F.max(F.struct(F.round("similarity", SCORE_DIGITS), -F.col("because_mid"), "similarity", "because_mid"))
    reasons = recs.join(liked, "uid").join(near, ["mid", "because_mid"]).groupBy("uid", "rank").agg(best.alias("best"))
    return recs.join(reasons, ["uid", "rank"], "left").select("uid", "rank", "mid", "best.because_mid", "best.similarity")


RECOMMENDATION_REASONS_SQL = f"""WITH recs AS ({USER_RECS_FROM_FACTORS_SQL}), {LATEST_RATINGS}, {ITEM_SIMILARITY_SQL_BODY},
w AS (SELECT r.uid, r."rank", s.mid AS because_mid, s.score AS similarity,
             row_number() OVER (PARTITION BY r.uid, r."rank" ORDER BY round(s.score, 9) DESC, s.mid) AS place
      FROM recs r JOIN latest l ON l.uid = r.uid AND l.score > 3 JOIN sims s ON s.src_mid = r.mid AND s.mid = l.mid)
SELECT r.uid, r."rank", r.mid, w.because_mid, w.similarity
FROM recs r LEFT JOIN w ON w.uid = r.uid AND w."rank" = r."rank" AND w.place = 1"""

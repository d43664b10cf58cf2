"""Real-time recommender queries in batch form: the rating log replayed as a table.

The streaming jobs in `reelrank.streaming` run the same operators on each
micro-batch; these plans compute the final result over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import collaborative as cf
from reelrank.operators import realtime as rt
from reelrank.plans import inputs
from reelrank.plans.factors import ITEM_SIMILARITY_SQL_BODY
from reelrank.plans.sql_common import ACCEPTED_RATINGS, WS
from reelrank.sources.tables import materialize


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.extract_payloads(inputs.raw(spark, data_dir, "rating_log"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rating events of the whole log (seq, uid, mid, score, timestamp)."""
    return rt.parse_events(payloads(spark, data_dir))


def similarity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factor-cosine movie graph, computed once per call and reused by every join."""
    return materialize(cf.item_similarity(inputs.movie_factors(spark, data_dir)))


PAYLOADS_SQL = f"""
payloads AS (
  SELECT seq, regexp_replace(split_part(line, 'MOVIE_RATING_PREFIX:', 2), '^{WS}+|{WS}+$', '', 'g') AS payload
  FROM rating_log WHERE contains(line, 'MOVIE_RATING_PREFIX:')),
parsed AS (
  SELECT seq, payload, f,
    CASE WHEN payload = '' THEN 'empty'
         WHEN len(f) <> 4 THEN 'field_count'
         WHEN NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
               AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
               AND regexp_full_match(f[3], '[0-9]+(\\.[0-9]+)?')
               AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL) THEN 'bad_number'
    END AS reason
  FROM (SELECT seq, payload, list_transform(string_split(payload, '|'),
                 lambda x: regexp_replace(x, '^{WS}+|{WS}+$', '', 'g')) AS f FROM payloads)),
ev AS (
  SELECT seq, CAST(f[1] AS BIGINT) AS uid, CAST(f[2] AS BIGINT) AS mid, CAST(f[3] AS DOUBLE) AS score,
         CASE WHEN CAST(f[4] AS BIGINT) >= 100000000000 THEN CAST(f[4] AS BIGINT) // 1000 ELSE CAST(f[4] AS BIGINT) END AS "timestamp"
  FROM parsed WHERE reason IS NULL),
dev AS (SELECT min(seq) AS seq, uid, mid, score, "timestamp" FROM ev GROUP BY uid, mid, score, "timestamp")"""


def parse_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating events from the log's rating payloads, with the repeat flag."""
    return rt.mark_repeats(events(spark, data_dir))


PARSE_RATING_EVENTS_SQL = f"""WITH {PAYLOADS_SQL[1:]}
SELECT e.seq, e.uid, e.mid, e.score, e."timestamp", e.seq > d.seq AS "repeat"
FROM ev e JOIN dev d ON d.uid = e.uid AND d.mid = e.mid AND d.score = e.score AND d."timestamp" = e."timestamp\""""


def rating_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating payloads that cannot be parsed, with the reason."""
    return rt.payload_rejects(payloads(spark, data_dir))


RATING_LOG_REJECTS_SQL = f"WITH {PAYLOADS_SQL[1:]} SELECT seq, payload, reason FROM parsed WHERE reason IS NOT NULL"


def format_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marker log line for every first occurrence of an accepted event."""
    marked = rt.mark_repeats(events(spark, data_dir))
    return rt.format_log_lines(marked.where("NOT repeat"))


def recent_ratings(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Each user's newest 20 distinct rating events."""
    return rt.recent_ratings(events(spark, data_dir), n)


RECENT_SQL = """
recent AS (SELECT uid, CAST(pos AS INTEGER) AS pos, mid, score, "timestamp", seq FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY "timestamp" DESC, seq DESC) AS pos FROM dev) WHERE pos <= 20)"""

RECENT_RATINGS_SQL = f"WITH {PAYLOADS_SQL[1:]}, {RECENT_SQL[1:]} SELECT * FROM recent"


def stream_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user's newest event, the 20 most similar movies the user never rated."""
    ev = events(spark, data_dir)
    recent = rt.recent_ratings(ev)
    rated = rt.rated_set(inputs.accepted_ratings(spark, data_dir), ev)
    return rt.stream_candidates(rt.triggers(recent), similarity_graph(spark, data_dir), rated)


CANDIDATES_SQL = f"""{ITEM_SIMILARITY_SQL_BODY[1:]},
{ACCEPTED_RATINGS[1:]},
rated AS (SELECT DISTINCT uid, mid FROM (SELECT uid, mid FROM accepted UNION ALL SELECT uid, mid FROM ev)),
trig AS (SELECT uid, mid AS trigger_mid FROM recent WHERE pos = 1),
nb AS (SELECT t.uid, s.mid, s.score AS sim FROM trig t JOIN sims s ON s.src_mid = t.trigger_mid
       WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.uid = t.uid AND r.mid = s.mid)),
cands AS (SELECT uid, CAST(rank AS INTEGER) AS rank, mid, sim FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY round(sim, 9) DESC, mid) AS rank FROM nb) WHERE rank <= 20)"""

STREAM_CANDIDATES_SQL = f"WITH {PAYLOADS_SQL[1:]}, {RECENT_SQL[1:]}, {CANDIDATES_SQL} SELECT * FROM cands"


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real-time score of each user's candidates from the newest 20 events."""
    ev = events(spark, data_dir)
    return rt.realtime_recs(ev, inputs.accepted_ratings(spark, data_dir), similarity_graph(spark, data_dir))


SCORED_SQL = """
scored AS (
  SELECT c.uid, c.mid, sum(s.score * r.score) / count(*) + log10(greatest(count(*) FILTER (WHERE r.score > 3), 1))
         - log10(greatest(count(*) FILTER (WHERE r.score <= 3), 1)) AS score
  FROM cands c JOIN recent r ON r.uid = c.uid JOIN sims s ON s.src_mid = c.mid AND s.mid = r.mid
  GROUP BY c.uid, c.mid),
ranked AS (SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, mid) AS INTEGER) AS rank, mid, score
           FROM scored)"""

SCORE_CANDIDATES_SQL = f"WITH {PAYLOADS_SQL[1:]}, {RECENT_SQL[1:]}, {CANDIDATES_SQL}, {SCORED_SQL[1:]} SELECT * FROM ranked"


def realtime_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real-time lists as the streaming recommender leaves them after the whole log."""
    return score_candidates(spark, data_dir)


LOG_FILTER_SQL = f"WITH {PAYLOADS_SQL[1:]} SELECT seq, payload FROM payloads"

RECENT_RATINGS_STATE_SQL = f"""WITH {PAYLOADS_SQL[1:]},
recent AS (SELECT uid, CAST(pos AS INTEGER) AS pos, mid, score, "timestamp", seq FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY "timestamp" DESC, seq DESC) AS pos FROM dev) WHERE pos <= 40)
SELECT * FROM recent"""

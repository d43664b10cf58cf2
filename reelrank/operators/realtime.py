"""Real-time recommendation operators over rating events.

These are plain DataFrame functions, so the same code serves a batch replay
of the log and each micro-batch of the live stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.constants import LIKE_THRESHOLD, RATING_MARKER, STREAM_CANDIDATES, STREAM_RECENT
from reelrank.functions.numbers import is_decimal, is_long, plain_double
from reelrank.functions.text import strip_ws
from reelrank.functions.timefmt import epoch_seconds
from reelrank.operators.joins import anti_join_large
from reelrank.operators.ranking import by_score, top_k

EVENT_KEY = ["uid", "mid", "score", "timestamp"]


def extract_payloads(lines: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """(seq, payload) of every line holding the marker: the trimmed text up to the next marker or the end."""
    between = F.split(F.col("line"), "\\Q" + marker + "\\E", 3)
    return lines.where(F.col("line").contains(marker)).select(
        "seq", strip_ws(F.get(between, 1)).alias("payload")
    )


def _parsed(payloads: DataFrame) -> DataFrame:
    fields = F.transform(F.split(F.col("payload"), "\\|", -1), lambda f: strip_ws(f))
    f = [F.get(F.col("fields"), i) for i in range(4)]
    numbers_ok = is_long(f[0]) & is_long(f[1]) & is_decimal(f[2]) & is_long(f[3])
    reason = (
        F.when(F.col("payload") == "", F.lit("empty"))
        .when(F.size("fields") != 4, F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    return payloads.withColumn("fields", fields).withColumn("reason", reason)


def parse_events(payloads: DataFrame) -> DataFrame:
    """Accepted payloads as typed events (seq, uid, mid, score, timestamp); no repeat flag."""
    p = _parsed(payloads).where(F.col("reason").isNull())
    f = [F.get(F.col("fields"), i) for i in range(4)]
    # try_cast although the fields were validated: the optimizer may evaluate
    # the casts in pushed-down filters before the validity check.
    return p.select(
        "seq",
        f[0].try_cast("bigint").alias("uid"),
        f[1].try_cast("bigint").alias("mid"),
        f[2].try_cast("double").alias("score"),
        epoch_seconds(f[3].try_cast("bigint")).alias("timestamp"),
    )


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Payloads that are not events, with reason 'empty', 'field_count' or 'bad_number'."""
    return _parsed(payloads).where(F.col("reason").isNotNull()).select("seq", "payload", "reason")


def mark_repeats(events: DataFrame) -> DataFrame:
    """Add `repeat`: true when an event with a smaller seq has the same (uid, mid, score, timestamp).

    The first seq per event is a partial aggregate joined back, so a value
    repeated many times costs one row per task before the shuffle.
    """
    first = events.groupBy(*EVENT_KEY).agg(F.min("seq").alias("first_seq"))
    return events.join(first, EVENT_KEY, "inner").select(
        "seq", *EVENT_KEY, (F.col("seq") > F.col("first_seq")).alias("repeat")
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Events counted once per (uid, mid, score, timestamp), kept as the smallest seq."""
    return events.groupBy(*EVENT_KEY).agg(F.min("seq").alias("seq")).select("seq", *EVENT_KEY)


def format_log_lines(events: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """The marker line the server writes for each event: marker + uid|mid|score|timestamp."""
    body = F.concat_ws(
        "|", F.col("uid").cast("string"), F.col("mid").cast("string"),
        plain_double(F.col("score")), F.col("timestamp").cast("string"),
    )
    return events.select("seq", F.concat(F.lit(marker), body).alias("line"))


def recent_ratings(events: DataFrame, n: int = STREAM_RECENT) -> DataFrame:
    """Each user's newest `n` distinct events by (timestamp, seq) descending; pos 1 is the newest."""
    ranked = top_k(distinct_events(events), ["uid"], [F.desc("timestamp"), F.desc("seq")], n, "pos")
    return ranked.select("uid", F.col("pos").cast("int").alias("pos"), "mid", "score", "timestamp", "seq")


def triggers(recent: DataFrame) -> DataFrame:
    """Each user's newest event (pos 1 of the recent list)."""
    return recent.where(F.col("pos") == 1).select("uid", F.col("mid").alias("trigger_mid"))


def rated_set(accepted: DataFrame, events: DataFrame) -> DataFrame:
    """(uid, mid) pairs the user has rated offline or online, repeats included (for anti joins)."""
    return accepted.select("uid", "mid").unionByName(events.select("uid", "mid"))


def stream_candidates(
    trig: DataFrame, sims: DataFrame, rated: DataFrame, k: int = STREAM_CANDIDATES
) -> DataFrame:
    """The `k` most similar neighbours of each trigger movie that the user never rated.

    The anti join runs before the cut, so rated neighbours never take a slot.
    """
    neighbours = trig.join(
        sims.select(F.col("src_mid").alias("trigger_mid"), "mid", F.col("score").alias("sim")),
        "trigger_mid",
    )
    unrated = anti_join_large(neighbours, rated, ["uid", "mid"])
    return top_k(unrated, ["uid"], [by_score("sim"), F.asc("mid")], k).select(
        "uid", F.col("rank").cast("int").alias("rank"), "mid", "sim"
    )


def score_candidates(
    candidates: DataFrame, recent: DataFrame, sims: DataFrame, like: float = LIKE_THRESHOLD
) -> DataFrame:
    """Similarity-weighted mean of the user's recent ratings of similar movies, plus like/dislike terms.

    For candidate c: S = recent entries (i, r) with sim(c, i) in the graph;
    score = sum(sim * r) / |S| + log10(max(up, 1)) - log10(max(down, 1)),
    where up counts r > like and down the rest. Empty S gives no row.
    """
    pairs = candidates.select("uid", F.col("mid").alias("c")).join(
        recent.select("uid", F.col("mid").alias("i"), F.col("score").alias("r")), "uid"
    )
    edges = sims.select(F.col("src_mid").alias("c"), F.col("mid").alias("i"), F.col("score").alias("s"))
    hits = pairs.join(edges, ["c", "i"])
    agg = hits.groupBy("uid", "c").agg(
        F.sum(F.col("s") * F.col("r")).alias("num"),
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(F.col("r") > like).alias("up"),
        F.count_if(F.col("r") <= like).alias("down"),
    )
    scored = agg.select(
        "uid", F.col("c").alias("mid"),
        (F.col("num") / F.col("cnt")
         + F.log10(F.greatest(F.col("up"), F.lit(1)))
         - F.log10(F.greatest(F.col("down"), F.lit(1)))).alias("score"),
    )
    return top_k(scored, ["uid"], [by_score(), F.asc("mid")], None).select(
        "uid", F.col("rank").cast("int").alias("rank"), "mid", "score"
    )


def realtime_recs(events: DataFrame, accepted: DataFrame, sims: DataFrame,
                  k: int = STREAM_CANDIDATES, n_recent: int = STREAM_RECENT) -> DataFrame:
    """Each user's real-time list from its newest event, newest events and rating history."""
    recent = recent_ratings(events, n_recent)
    cands = stream_candidates(triggers(recent), sims, rated_set(accepted, events), k)
    return score_candidates(cands, recent, sims)


def replace_user_recs(stored: DataFrame, triggering: DataFrame, new_recs: DataFrame) -> DataFrame:
    """Keyed replace: triggering users' stored rows are dropped and their new rows (maybe none) added."""
    keep = stored.join(triggering.select("uid").distinct(), "uid", "left_anti")
    return keep.unionByName(new_recs.select(*stored.columns))

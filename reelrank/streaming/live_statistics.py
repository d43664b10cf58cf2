"""Rating counts and averages of all movies, kept current while ratings stream in.

Spark's state holds each user's last online score per movie, so a re-rating can take the old
score back. What a micro-batch changes is added to the totals per movie, a table
that grows with the catalogue only. Its versions carry the number of their batch: a batch that
runs again after a crash starts from the same version and writes the same one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelrank.constants import HALF_STAR_SCORES
from reelrank.operators.joins import checked_broadcast
from reelrank.operators.realtime import extract_payloads, parse_events
from reelrank.plans import inputs
from reelrank.plans.maintenance import UPSERT_RATINGS_SQL
from reelrank.sources.tables import latest_version, materialize, read_version, write_version
from reelrank.streaming.sources import DEFAULT_FILES_PER_TRIGGER, log_source, read_log_stream, start_rejects, stream_home

STATE = "mids array<bigint>, scores array<double>, seqs array<bigint>"
CHANGES = "uid bigint, mid bigint, old double, new double"


def score_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A user's movies whose last score (largest seq) changed, with the online score before; null if there was none."""
    known = {m: (q, s) for m, s, q in zip(*state.get)} if state.exists else {}
    before = {}
    for batch in batches:
        last = batch.loc[batch.groupby("mid").seq.idxmax()]
        for mid, score, seq in zip(last.mid.tolist(), last.score.tolist(), last.seq.tolist()):
            if mid not in known or seq > known[mid][0]:
                before.setdefault(mid, known[mid][1] if mid in known else None)
                known[mid] = (seq, score)
    state.update((list(known), [s for _, s in known.values()], [q for q, _ in known.values()]))
    mids = list(before)
    yield pd.DataFrame({
        "uid": pd.Series([key[0]] * len(mids), dtype="int64"), "mid": pd.Series(mids, dtype="int64"),
        "old": pd.Series([before[m] for m in mids], dtype="float64"), "new": pd.Series([known[m][1] for m in mids], dtype="float64")})


def _totals(ratings: DataFrame) -> DataFrame:
    """Number and sum of the half-star scores of every movie; half stars add up exactly."""
    return ratings.where(_counts("score")).groupBy("mid").agg(F.count("*").alias("count"), F.sum("score").alias("total"))


def _counts(score: str) -> Column:
    return F.coalesce(F.col(score).isin(*HALF_STAR_SCORES), F.lit(False))


def add_changes(home: str, changes: DataFrame, batch_id: int) -> None:
    """Publish the totals after one micro-batch as version `batch_id` + 1."""
    spark = changes.sparkSession
    changes = materialize(changes)
    # A pair's first online score replaces the one in the rating table. The table is read past the few pairs.
    first = changes.where("old is null").select("uid", "mid")
    offline = read_version(spark, f"{home}/ratings", 0).join(checked_broadcast(first), ["uid", "mid"], "left_semi")
    changes = changes.join(offline.withColumnRenamed("score", "offline"), ["uid", "mid"], "left").withColumn("old", F.coalesce("old", "offline"))
    worth = lambda value: F.sum(F.when(_counts("new"), value("new")).otherwise(0) - F.when(_counts("old"), value("old")).otherwise(0))
    moved = changes.groupBy("mid").agg(worth(lambda c: F.lit(1)).alias("more"), worth(F.col).alias("gain"))
    before = read_version(spark, f"{home}/totals", latest_version(spark, f"{home}/totals", below=batch_id + 1))
    after = before.join(moved, "mid", "full_outer").fillna(0, ["count", "total", "more", "gain"])
    write_version(after.select("mid", (F.col("count") + F.col("more")).alias("count"), (F.col("total") + F.col("gain")).alias("total")),
                  f"{home}/totals", batch_id + 1)


def current_statistics(spark: SparkSession, home: str) -> DataFrame:
    """(`mid`, `count`, `avg`) as of the last complete micro-batch; may be read while the stream runs."""
    totals = read_version(spark, f"{home}/totals", latest_version(spark, f"{home}/totals"))
    return totals.where("count > 0").select("mid", F.col("count").cast("bigint").alias("count"), (F.col("total") / F.col("count")).alias("avg"))


def start_live_statistics(lines: DataFrame, home: str):
    """Start the stream of statistics and that of rejected payloads, both until they are caught up."""
    payloads = extract_payloads(lines)
    rejects = start_rejects(payloads, home, {"availableNow": True})
    changes = parse_events(payloads).groupBy("uid").applyInPandasWithState(
        score_changes, CHANGES, STATE, "append", GroupStateTimeout.NoTimeout)
    totals = (changes.writeStream.foreachBatch(partial(add_changes, home)).option("checkpointLocation", f"{home}/checkpoint")
              .trigger(availableNow=True).start())
    return totals, rejects


def live_statistics_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Follow the rating log until caught up; returns every movie's current number of ratings and average score.

    A user counts once per movie, with the latest online score or else the offline one. The offline
    ratings are those of the job's first start. Rejected payloads are kept in a quarantine.
    """
    folder, pattern = log_source(data_dir)
    home = stream_home(spark, "live_statistics", folder)
    if latest_version(spark, f"{home}/ratings") is None:
        write_version(inputs.latest_ratings(spark, data_dir).select("uid", "mid", "score"), f"{home}/ratings", 0)
    if latest_version(spark, f"{home}/totals") is None:
        write_version(_totals(read_version(spark, f"{home}/ratings", 0)), f"{home}/totals", 0)
    for query in start_live_statistics(read_log_stream(spark, folder, pattern, max_files_per_trigger), home):
        query.awaitTermination()
    return current_statistics(spark, home)


LIVE_STATISTICS_SQL = f"""WITH merged AS ({UPSERT_RATINGS_SQL})
SELECT mid, count(*) AS count, avg(score) AS avg FROM merged
WHERE score IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) GROUP BY mid"""

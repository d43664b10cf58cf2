"""The real-time recommender and the rating upsert as checkpointed streaming jobs.

Spark's keyed state holds what the recommender knows of each user: the newest events and
the movies rated online. A micro-batch gets the state of its own users only, and a batch that
runs again after a failure starts from the state before it and replaces its own output: no
loss and no double effect. Rejected payloads go to a quarantine table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelrank.constants import STREAM_CANDIDATES, STREAM_HISTORY, STREAM_RECENT
from reelrank.operators import collaborative as cf
from reelrank.operators import maintenance as mt
from reelrank.operators import realtime as rt
from reelrank.plans import inputs
from reelrank.sources.schemas import RECS
from reelrank.sources.tables import RecentVersions, latest_version, list_versions, materialize, publish, read_version, write_version
from reelrank.streaming.recent_state import EVENT_COLUMNS, TYPES, keep_newest
from reelrank.streaming.sources import DEFAULT_FILES_PER_TRIGGER, log_source, read_log_stream, start_rejects, stream_home

STATE = "mids array<bigint>, scores array<double>, timestamps array<bigint>, seqs array<bigint>, rated array<bigint>"
TASTES = "uid bigint, mids array<bigint>, scores array<double>, rated array<bigint>"


def update_taste(recent: int, cap: int = STREAM_HISTORY):
    """State function: fold a user's new events in, and give the newest `recent` ones and all movies rated online."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *stored, rated = state.get if state.exists else ([], [], [], [], [])
        newest, rated = pd.DataFrame(dict(zip(EVENT_COLUMNS, stored))).astype(TYPES), set(rated)
        for batch in batches:  # in pieces, so a very active user needs no more memory than others
            rated.update(batch.mid.tolist())
            newest = keep_newest(pd.concat([newest, batch[EVENT_COLUMNS].astype(TYPES)], ignore_index=True), cap)
        rated = sorted(rated)
        state.update((*[newest[c].tolist() for c in EVENT_COLUMNS], rated))
        head = newest.head(recent)
        yield pd.DataFrame({"uid": [key[0]], "mids": [head.mid.tolist()], "scores": [head.score.tolist()], "rated": [rated]})

    return update


def replace_lists(home: str, offline: DataFrame, sims: DataFrame, k: int, tastes: DataFrame, batch_id: int) -> None:
    """Write the new lists of one micro-batch's users; a row without a rank marks a list that is now empty."""
    tastes = materialize(tastes)
    if tastes.isEmpty():
        return
    recent = tastes.select("uid", F.posexplode(F.arrays_zip("mids", "scores")).alias("at", "event")).select(
        "uid", (F.col("at") + 1).alias("pos"), F.col("event.mids").alias("mid"), F.col("event.scores").alias("score"))
    online = tastes.select("uid", F.explode("rated").alias("mid"))
    # The offline ratings are read past the few candidates, and not shuffled.
    candidates = rt.stream_candidates(rt.triggers(recent), sims, rt.rated_set(offline, online), k)
    lists = rt.score_candidates(candidates, recent, sims)
    write_version(lists.unionByName(tastes.select("uid"), allowMissingColumns=True), f"{home}/lists", batch_id)


def current_lists(spark: SparkSession, home: str) -> DataFrame:
    """Every user's list as of the last complete micro-batch that touched the user; may be read while the stream runs."""
    complete = [f"{home}/lists/v={v}" for v in list_versions(spark, f"{home}/lists")]
    if not complete:
        return spark.createDataFrame([], RECS)
    lists = spark.read.option("basePath", f"{home}/lists").parquet(*complete)
    newest = F.max("v").over(Window.partitionBy("uid"))
    return lists.withColumn("newest", newest).where("v = newest and rank is not null").select(*RECS.names)


def start_streaming_recommender(
    lines: DataFrame, base_ratings: DataFrame, sims: DataFrame, home: str, trigger: dict | None = None,
    recent: int = STREAM_RECENT, k: int = STREAM_CANDIDATES,
):
    """Start the recommender over a stream of log rows, and the stream of its rejects; both write under `home`.

    `base_ratings` are the accepted offline ratings as of this start; their
    movies are never recommended to the users who rated them.
    """
    trigger = trigger or {"availableNow": True}
    payloads = rt.extract_payloads(lines)
    tastes = rt.parse_events(payloads).groupBy("uid").applyInPandasWithState(
        update_taste(recent), TASTES, STATE, "append", GroupStateTimeout.NoTimeout)
    lists = (tastes.writeStream.foreachBatch(partial(replace_lists, home, base_ratings, sims, k))
             .option("checkpointLocation", f"{home}/checkpoint").trigger(**trigger).start())
    return lists, start_rejects(payloads, home, trigger)


def streaming_recommender_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Run the recommender over the rating log until caught up; return the real-time lists."""
    folder, pattern = log_source(data_dir)
    home = stream_home(spark, "recommender", folder)
    sims = publish(cf.item_similarity(inputs.movie_factors(spark, data_dir)), f"{home}/similarity")
    lines = read_log_stream(spark, folder, pattern, max_files_per_trigger)
    for query in start_streaming_recommender(lines, inputs.accepted_ratings(spark, data_dir), sims, home):
        query.awaitTermination()
    return current_lists(spark, home)


def upsert_batch(table: RecentVersions, events: DataFrame, batch_id: int) -> None:
    """Publish the rating table with one micro-batch of events merged in, as version `batch_id` + 1."""
    spark = events.sparkSession
    before = read_version(spark, table.path, latest_version(spark, table.path, below=batch_id + 1))
    changes = materialize(mt.merge_online_changes(mt.online_changes(events)))
    table.write(mt.apply_online_changes(before, changes), batch_id + 1)


def stream_rating_upsert(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Keep the rating table current from the log; every version is complete, also while the stream runs.

    The first version holds the offline ratings as of the job's first start.
    """
    folder, pattern = log_source(data_dir)
    home = stream_home(spark, "rating_upsert", folder)
    table = RecentVersions(f"{home}/ratings")
    if latest_version(spark, table.path) is None:
        table.write(mt.before_online_changes(inputs.latest_ratings(spark, data_dir)), 0)
    payloads = rt.extract_payloads(read_log_stream(spark, folder, pattern, max_files_per_trigger))
    trigger = {"availableNow": True}
    merged = (rt.parse_events(payloads).writeStream.foreachBatch(partial(upsert_batch, table))
              .option("checkpointLocation", f"{home}/checkpoint").trigger(**trigger).start())
    for query in (merged, start_rejects(payloads, home, trigger)):
        query.awaitTermination()
    return read_version(spark, table.path, latest_version(spark, table.path)).select("uid", "mid", "score", "timestamp")

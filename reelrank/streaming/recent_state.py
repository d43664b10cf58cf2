"""Per-user queue of the newest rating events, kept as streaming state.

Each user's state holds its newest 40 distinct events (plus events tied in
time with the 40th, so a late repeat of an evicted event is recognised).
Every micro-batch emits a numbered snapshot of the touched users' queues to
an append-only Parquet history; the current queue of a user is its
highest-numbered snapshot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelrank.constants import STREAM_HISTORY
from reelrank.operators.realtime import extract_payloads, parse_events
from reelrank.streaming.sources import log_source, read_log_stream, stream_home

STATE_SCHEMA = (
    "mids array<bigint>, scores array<double>, timestamps array<bigint>, seqs array<bigint>, version bigint"
)
OUTPUT_SCHEMA = "uid bigint, version bigint, pos int, mid bigint, score double, timestamp bigint, seq bigint"
EVENT_COLUMNS = ["mid", "score", "timestamp", "seq"]


def keep_newest(events: pd.DataFrame, cap: int) -> pd.DataFrame:
    """Distinct events (smallest seq per (mid, score, timestamp)), newest first, cut after `cap`.

    Events sharing the timestamp of the cap-th one are kept as well.
    """
    first = events.sort_values("seq", kind="stable").drop_duplicates(["mid", "score", "timestamp"], keep="first")
    ordered = first.sort_values(["timestamp", "seq"], ascending=[False, False], kind="stable")
    if len(ordered) > cap:
        edge = ordered["timestamp"].iloc[cap - 1]
        ordered = ordered[(np.arange(len(ordered)) < cap) | (ordered["timestamp"].to_numpy() == edge)]
    return ordered.reset_index(drop=True)


TYPES = {"mid": "int64", "score": "float64", "timestamp": "int64", "seq": "int64"}


def update_queue(cap: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (uid,) = key
        version = 0
        kept = pd.DataFrame({c: pd.Series(dtype=t) for c, t in TYPES.items()})
        if state.exists:
            mids, scores, timestamps, seqs, version = state.get
            kept = pd.DataFrame({"mid": mids, "score": scores, "timestamp": timestamps, "seq": seqs}).astype(TYPES)
        # Fold the user's rows chunk by chunk, so memory stays at the queue plus one chunk
        # even for a user with a large share of a micro-batch.
        for chunk in batches:
            kept = keep_newest(pd.concat([kept, chunk[EVENT_COLUMNS].astype(TYPES)], ignore_index=True), cap)
        version += 1
        state.update((
            kept["mid"].tolist(), kept["score"].tolist(), kept["timestamp"].tolist(), kept["seq"].tolist(), version,
        ))
        head = kept.head(cap)
        yield pd.DataFrame({
            "uid": np.full(len(head), uid, dtype="int64"),
            "version": np.full(len(head), version, dtype="int64"),
            "pos": np.arange(1, len(head) + 1, dtype="int32"),
            "mid": head["mid"].to_numpy(), "score": head["score"].to_numpy(),
            "timestamp": head["timestamp"].to_numpy(), "seq": head["seq"].to_numpy(),
        })

    return update


def start_recent_state(lines: DataFrame, out_path: str, checkpoint: str, cap: int = STREAM_HISTORY,
                       trigger: dict | None = None):
    """Start the stateful queue: log lines -> events -> per-user snapshots appended to `out_path`."""
    events = parse_events(extract_payloads(lines))
    snapshots = events.groupBy("uid").applyInPandasWithState(
        update_queue(cap), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    writer = (
        snapshots.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def current_queues(snapshots: DataFrame) -> DataFrame:
    """Each user's latest snapshot: (uid, pos, mid, score, timestamp, seq)."""
    latest = snapshots.groupBy("uid").agg(F.max("version").alias("version"))
    return snapshots.join(latest, ["uid", "version"]).select("uid", "pos", "mid", "score", "timestamp", "seq")


def recent_ratings_state(spark: SparkSession, data_dir: str, cap: int = STREAM_HISTORY) -> DataFrame:
    """Run the queue over the rating log until caught up; return every user's newest 40 events."""
    folder, pattern = log_source(data_dir)
    home = stream_home(spark, "recent_state", folder)
    query = start_recent_state(read_log_stream(spark, folder, pattern), f"{home}/snapshots", f"{home}/checkpoint", cap)
    query.awaitTermination()
    return current_queues(spark.read.parquet(f"{home}/snapshots"))



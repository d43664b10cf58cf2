"""Streaming jobs give the batch result whatever the micro-batch cut, also across restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelrank.operators import realtime as rt
from reelrank.plans import inputs, maintenance, realtime
from reelrank.streaming import live_statistics, log_filter, recent_state, recommender

from .conftest import sf_dir


def _split_log(source: str, parts: int) -> tuple[str, list[str]]:
    """A folder with the source's tables and its rating log cut into `parts` files by seq."""
    folder = tempfile.mkdtemp(prefix="reelrank-stream-")
    for name in ("ratings", "movie_factors", "users", "movies"):
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    log = pq.read_table(os.path.join(source, "rating_log.parquet")).sort_by("seq")
    step = -(-log.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(folder, f".stage-{i}.parquet")
        pq.write_table(log.slice(i * step, step), path)
        staged.append(path)
    return folder, staged


def _release(folder: str, staged: list[str], upto: int) -> None:
    for i, path in enumerate(staged[:upto]):
        target = os.path.join(folder, f"rating_log-{i:03d}.parquet")
        if not os.path.exists(target):
            shutil.copyfile(path, target)


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def split_folder():
    return _split_log(sf_dir("sf0.01"), 4)


def test_recommender_batches_and_restart(spark, split_folder):
    folder, staged = split_folder
    _release(folder, staged, 2)
    recommender.streaming_recommender_job(spark, folder, max_files_per_trigger=1)
    _release(folder, staged, 4)
    got = recommender.streaming_recommender_job(spark, folder, max_files_per_trigger=1)
    want = realtime.realtime_recs(spark, folder)
    assert _rows(got) == _rows(want)
    home = recommender.stream_home(spark, "recommender", f"{folder}/rating_log*.parquet")
    rejects = rt.payload_rejects(realtime.payloads(spark, folder))
    assert _rows(spark.read.parquet(f"{home}/rejects")) == _rows(rejects) != []


def test_recommender_sees_offline_ratings_added_before_a_restart(spark):
    folder, staged = _split_log(sf_dir("sf0.001"), 2)
    _release(folder, staged, 1)
    recommender.streaming_recommender_job(spark, folder)
    path = os.path.join(folder, "ratings.parquet")
    ratings = pq.read_table(path)
    # Made up for the test: every user of the log has now rated the movies of the first lists.
    listed = realtime.realtime_recs(spark, sf_dir("sf0.001")).select("uid", "mid").collect()
    assert listed
    added = pa.table({"uid": [r.uid for r in listed], "mid": [r.mid for r in listed],
                      "score": [4.0] * len(listed), "timestamp": [1_600_000_000] * len(listed)})
    pq.write_table(pa.concat_tables([ratings, added.cast(ratings.schema)]), path)
    _release(folder, staged, 2)
    late = pq.read_table(staged[1]).column("line").to_pylist()
    users = {int(p.split("|")[0]) for line in late if len(p := line.partition("MOVIE_RATING_PREFIX:")[2].strip()) and p.split("|")[0].isdigit()}
    got = {(r.uid, r.mid) for r in recommender.streaming_recommender_job(spark, folder).collect()}
    assert not {p for p in got if p[0] in users} & {(r.uid, r.mid) for r in listed}


def test_rating_upsert_batches(spark, split_folder):
    folder, staged = split_folder
    _release(folder, staged, 4)
    got = recommender.stream_rating_upsert(spark, folder, max_files_per_trigger=1)
    assert _rows(got) == _rows(maintenance.upsert_ratings(spark, folder))


def test_recent_state_batches(spark):
    folder, staged = _split_log(sf_dir("odd"), 3)
    _release(folder, staged, 1)
    recent_state.recent_ratings_state(spark, folder)
    _release(folder, staged, 3)
    got = recent_state.recent_ratings_state(spark, folder)
    want = rt.recent_ratings(realtime.events(spark, folder), 40)
    assert _rows(got) == _rows(want)


def test_log_filter_exactly_once(spark):
    folder, staged = _split_log(sf_dir("sf0.01"), 3)
    _release(folder, staged, 2)
    log_filter.log_filter_stream(spark, folder)
    _release(folder, staged, 3)
    got = log_filter.log_filter_stream(spark, folder)
    want = realtime.payloads(spark, folder)
    assert _rows(got) == _rows(want)


def test_base_ratings_in_rated_set(spark, split_folder):
    folder, _ = split_folder
    recs = realtime.realtime_recs(spark, folder)
    rated = inputs.accepted_ratings(spark, folder).select("uid", "mid")
    assert recs.join(rated, ["uid", "mid"], "left_semi").count() == 0


def test_live_statistics_do_not_depend_on_batches_restarts_or_repeated_batches(spark):
    folder, staged = _split_log(sf_dir("sf0.01"), 4)
    whole, parts = _split_log(sf_dir("sf0.01"), 1)
    _release(whole, parts, 1)
    want = _rows(live_statistics.live_statistics_job(spark, whole))
    _release(folder, staged, 2)
    early = _rows(live_statistics.live_statistics_job(spark, folder, max_files_per_trigger=1))
    assert early != want
    _release(folder, staged, 4)
    assert _rows(live_statistics.live_statistics_job(spark, folder, max_files_per_trigger=1)) == want
    assert _rows(live_statistics.live_statistics_job(spark, folder)) == want  # nothing new, nothing counted twice


def test_a_repeated_batch_of_score_changes_counts_once(spark, tmp_path):
    home = str(tmp_path)
    rated = spark.createDataFrame([(1, 10, 4.0), (2, 10, 2.0)], "uid long, mid long, score double")
    live_statistics.write_version(rated, f"{home}/ratings", 0)
    live_statistics.write_version(live_statistics._totals(rated), f"{home}/totals", 0)
    changes = [[(1, 10, None, 5.0), (3, 10, None, 3.5), (3, 11, None, 1.0)], [(3, 11, 1.0, 7.25), (1, 10, 5.0, 0.5)]]
    for batch, rows in ((0, changes[0]), (0, changes[0]), (1, changes[1]), (1, changes[1])):
        live_statistics.add_changes(home, spark.createDataFrame(rows, live_statistics.CHANGES), batch)
    assert _rows(live_statistics.current_statistics(spark, home)) == [(10, 3, 2.0)]

"""Hand-worked cases: list sizes, folder tables as streams, ingest without accepted rows, large numbers."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from reelrank.functions.timefmt import epoch_seconds
from reelrank.plans import loading, maintenance, realtime
from reelrank.streaming import live_statistics, log_filter, recent_state, recommender
from reelrank.streaming.sources import with_arrival_number

from .conftest import assert_same_rows, duck_for, sf_dir


@pytest.fixture
def folder_tables(spark, tmp_path):
    """The small tables with the rating log as a folder of part files."""
    home = tmp_path / "site"
    home.mkdir()
    for name in os.listdir(sf_dir("sf0.001")):
        if not name.startswith("rating_log"):
            shutil.copyfile(os.path.join(sf_dir("sf0.001"), name), home / name)  # the samples may be read-only
    log = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "rating_log.parquet"))
    log.repartitionByRange(3, "seq").write.parquet(str(home / "rating_log.parquet"))
    return str(home)


@pytest.mark.parametrize("query,sql", [
    (log_filter.log_filter_stream, realtime.LOG_FILTER_SQL),
    (recent_state.recent_ratings_state, realtime.RECENT_RATINGS_STATE_SQL),
    (recommender.streaming_recommender_job, realtime.SCORE_CANDIDATES_SQL),
    (recommender.stream_rating_upsert, maintenance.UPSERT_RATINGS_SQL),
    (live_statistics.live_statistics_job, live_statistics.LIVE_STATISTICS_SQL),
], ids=lambda f: getattr(f, "__name__", ""))
def test_streams_read_a_log_of_part_files(spark, folder_tables, query, sql):
    assert_same_rows(query(spark, folder_tables), duck_for(sf_dir("sf0.001")), sql)


def test_ingest_without_accepted_rows_is_empty(spark, tmp_path):
    tags = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "tags.parquet"))
    for name, rows in (("blank", tags.limit(3).withColumn("tag", F.lit(" "))), ("none", tags.limit(0))):
        rows.write.parquet(str(tmp_path / name / "tags.parquet"))
        got = loading.ingest_tags(spark, str(tmp_path / name), str(tmp_path / f"{name}_out"))
        assert got.count() == 0 and set(got.columns) == set(tags.columns)


def test_large_times_are_divided_as_whole_numbers(spark):
    rows = spark.createDataFrame([(9223372036854775807,), (1500000000123,), (1500000000,), (None,)], "t long")
    assert [r.s for r in rows.select(epoch_seconds("t").alias("s")).collect()] == [9223372036854775, 1500000000, 1500000000, None]


def test_arrival_numbers_are_unique_over_partitions(spark):
    rows = spark.createDataFrame([(p, o) for p in range(3) for o in range(5)], "partition int, offset long")
    got = with_arrival_number(rows).collect()
    assert len({r.seq for r in got}) == 15
    assert all(a.seq < b.seq for a in got for b in got if a.partition == b.partition and a.offset < b.offset)

"""Lists refreshed between trainings and the removal of orphans. All users, movies and scores are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.operators import collaborative as cf
from reelrank.plans import  maintenance
from reelrank.plans.realtime import events


def test_one_score_is_shrunk(spark):
    movies = spark.createDataFrame([(7, [0.6, 0.8]), (8, [0.0, 0.0])], "mid long, features array<double>")
    ratings = spark.createDataFrame([(1, 7, 4.0), (2, 8, 5.0), (3, 9, 5.0)], "uid long, mid long, score double")
    vectors = cf.fit_users(ratings, movies)
    assert sorted(r.uid for r in vectors.collect()) == [1, 2]  # user 3 scored no movie that has a vector
    assert [(r.uid, r.rank, r.mid, round(r.score, 6)) for r in cf.user_recs(ratings, vectors, movies).collect()] == [(1, 1, 7, 3.960396)]


def test_a_second_purge_finds_nothing(spark, tmp_path):
    users, movies = spark.createDataFrame([(1,), (1,), (2,)], "uid long"), spark.createDataFrame([(5,)], "mid long")
    tables = {
        "ratings": spark.createDataFrame([(1, 5, 4.0), (1, 5, 4.0), (3, 5, 1.0), (3, 5, 1.0), (None, 6, 2.0), (2, 6, 9.9)], "uid long, mid long, score double"),
        "movie_factors": spark.createDataFrame([(5, [1.0]), (6, None)], "mid long, features array<double>"),
        "tags": spark.createDataFrame([], "uid long, mid long, tag string"),
    }
    first = {tuple(r) for r in maintenance.purge_orphans(tables, users, movies, str(tmp_path / "a")).collect()}
    assert first == {("ratings", 3, 5, 2, True, False), ("ratings", None, 6, 1, True, True), ("ratings", 2, 6, 1, False, True),
                     ("movie_factors", None, 6, 1, False, True)}
    clean = {n: spark.read.schema(t.schema).parquet(str(tmp_path / "a" / n / "orphan=false")) for n, t in tables.items() if n != "tags"}
    assert [tuple(r) for r in clean["ratings"].collect()] == [(1, 5, 4.0)] * 2
    assert maintenance.purge_orphans(clean, users, movies, str(tmp_path / "b")).isEmpty()

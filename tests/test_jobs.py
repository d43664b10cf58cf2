"""Search index updates, exports, as-of joins, retrieval and the backtest, on small cases and against brute force.

Titles, users, requests and ratings here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import search
from reelrank.operators import collaborative as cf
from reelrank.operators.asof import asof_join
from reelrank.operators.ranking import by_score, top_k
from reelrank.operators.retrieval import CATALOGUE_BYTES, best_products, fits_catalogue
from reelrank.operators.similarity import top_dot_products
from reelrank.plans import insights, statistics
from reelrank.sources.tables import EXPORT_FORMATS, export_table, replace_by_key, write_by_key

from .conftest import assert_same_rows, duck_for


def _files(folder: str) -> dict[str, int]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_replacing_nothing_leaves_a_keyed_table(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "mid long, x string")
    write_by_key(rows, str(tmp_path / "t"), "mid")
    replace_by_key(rows.limit(0), str(tmp_path / "t"), "mid")
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2


@pytest.mark.parametrize("fmt", sorted(EXPORT_FORMATS))
def test_exports_keep_every_value(spark, tmp_path, fmt):
    texts = ["", None, " ", "  both  ", 'say "so"', '"', '""', "a,b", "back\\slash", '\\"', "two\nlines", "mac\rline", "dos\r\nline", "\n", "a|b",
             "2024-01-01", "007", "1e5", "null", "NULL", "true", "é日🙂", "\t", "#x", "'", "{}", "\\", "\\n", "x\\"]
    rows = [(k, t, texts[-k - 1]) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "mid long, name string, tags string").repartition(3)
    for _ in range(2):  # the second export replaces the first
        got = export_table(table, str(tmp_path / "out"), fmt)
    assert sorted(map(tuple, got.collect())) == rows and got.schema == table.schema
    with pytest.raises(ValueError):
        export_table(table, str(tmp_path / "out"), "xls")


def test_asof_join_equals_a_search_through_all_pairs(spark):
    draw = random.Random(3)
    user = lambda: draw.choice(["a", "a", "a", "a", "b", "c", None])
    asked = [(user(), draw.choice([draw.randrange(-50, 400), None]), k, f"r{k}") for k in range(150)]
    rated = [(user(), draw.choice([draw.randrange(-60, 500), None]), k) for k in range(300)]
    left = spark.createDataFrame(rated, "user string, at long, n int")
    right = spark.createDataFrame(asked, "user string, time long, id int, route string")
    want = []
    for u, at, n in rated:
        found = [(t, i, r) for v, t, i, r in asked if u is not None and u == v and None not in (t, at) and t <= at]
        want.append((n, max(found)[2] if found else None))
    for span in (7, 100, 10_000):
        got = asof_join(left, right, ["user"], "at", "time", "id", ["route"], span)
        assert sorted((r.n, r.route) for r in got.collect()) == want


def test_best_products_equal_all_products(spark):
    draw = np.random.default_rng(4)
    movies = np.round(draw.normal(size=(1500, 5)) * draw.exponential(size=(1500, 1)), 1)
    users = np.round(draw.normal(size=(60, 5)), 1)
    seen = [sorted(draw.choice(1600, draw.integers(0, 900), replace=False).tolist()) for _ in users]
    u = spark.createDataFrame([(k, v.tolist(), s) for k, (v, s) in enumerate(zip(users, seen))], "uid long, features array<double>, seen array<long>")
    m = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(movies)], "mid long, features array<double>")
    for positive, skip in ((True, None), (False, "seen")):
        want = []
        for k, products in enumerate(users @ movies.T):
            open_ = [j for j in range(1500) if (not skip or j not in set(seen[k])) and (products[j] > 0 or not positive)]
            best = sorted(open_, key=lambda j: (-round(products[j], 9), j))[:20]
            want += [(k, place, j) for place, j in enumerate(best, 1)]
        plan = best_products(u, m, 20, positive, skip)
        assert sorted((r.uid, r.rank, r.mid) for r in plan.collect()) == want
        assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()  # users stay where they are
    assert best_products(u, m.limit(0), 20).count() == 0


def test_blocks_of_a_large_catalogue_give_the_same_best_products(spark):
    draw = np.random.default_rng(6)
    vectors = lambda n: [(k, np.round(v, 1).tolist()) for k, v in enumerate(draw.normal(size=(n, 4)))]
    u, m = spark.createDataFrame(vectors(90), "uid long, features array<float>"), spark.createDataFrame(vectors(400), "mid long, features array<float>")
    want = {(r.uid, r.mid) for r in best_products(u, m, 5).collect()}
    parts = top_dot_products(u, m, "uid", "mid", "features", 5, block_rows=40, right_block_rows=150)
    ranked = top_k(parts, ["lid"], [by_score(), F.asc("rid")], 5)
    assert {(r.lid, r.rid) for r in ranked.collect()} == want and len(want) == 450


def test_a_catalogue_of_single_precision_vectors_counts_four_bytes_a_value(spark):
    movies = spark.range(3).select(F.array_repeat(F.lit(1.0).cast("float"), (CATALOGUE_BYTES - 24) // 12).alias("features"))
    assert fits_catalogue(movies) and not fits_catalogue(movies.select(F.col("features").cast("array<double>").alias("features")))


def test_pairs_of_few_users_are_made_by_many_tasks(spark):
    ratings = spark.range(2000).select(F.col("id").alias("uid"), (F.col("id") % 7).alias("mid"))
    pairs = cf.user_item_pairs(ratings)
    sizes = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 14000 and len(sizes) > 100


def test_times_beyond_all_dates_stop_no_job(spark, tmp_path):
    rows = [(1, 5, 4.0, 1_700_000_000), (2, 5, 3.0, 1_700_000_000_000_000_000)]  # the second in nanoseconds
    spark.createDataFrame(rows, "uid long, mid long, score double, timestamp long").write.parquet(str(tmp_path / "ratings.parquet"))
    assert sorted((r.yearmonth or 0) for r in statistics.rating_months(spark, str(tmp_path)).collect()) == [0, 202311]
    assert sum(r["count"] for r in statistics.monthly_rating_counts(spark, str(tmp_path)).collect()) == 2
    assert insights.movie_activity_dashboard(spark, str(tmp_path)).count() == 1

"""Properties of the queries without a fixed answer: models, splits, sketches, round trips."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import collaborative as cf
from reelrank.operators import ranking
from reelrank.operators import realtime as rt
from reelrank.plans import inputs, insights, maintenance, realtime, routes, statistics
from reelrank.plans.site import SiteData
from reelrank.sources.ingest import latest_ratings

from .conftest import sf_dir


def test_als_beats_mean_on_planted_low_rank(spark):
    rng = np.random.default_rng(3)
    u, m = rng.normal(size=(60, 3)), rng.normal(size=(40, 3))
    rows = [(i, j, float(np.clip(np.round((u[i] @ m[j] + 3) * 2) / 2, 0.5, 5.0)), 1)
            for i in range(60) for j in range(40) if rng.random() < 0.5]
    latest = spark.createDataFrame(rows, "uid bigint, mid bigint, score double, timestamp bigint")
    model = cf.train_als(latest, rank=5, iters=10, reg=0.01, seed=1)
    uf, mf = cf.model_factors(model)
    pred = cf.predict_ratings(latest.select("uid", "mid"), uf, mf)
    fit = cf.rmse(latest, pred).first().rmse
    mean = latest.agg(F.avg("score")).first()[0]
    base = latest.agg(F.sqrt(F.avg(F.pow(F.col("score") - mean, 2)))).first()[0]
    assert fit < base
    again = cf.model_factors(cf.train_als(latest, rank=5, iters=10, reg=0.01, seed=1))[1]
    a = {r.mid: r.features for r in mf.collect()}
    b = {r.mid: r.features for r in again.collect()}
    assert a == b


def test_training_reads_ratings_once_and_sends_vectors_to_few_blocks(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    schema = "uid bigint, mid bigint, score double, timestamp bigint"
    rows = [(u, m, 0.5 + (u * m) % 10 / 2, t) for u in range(40) for m in range(20) for t in (1, 2)]
    ratings = spark.createDataFrame(rows, schema).mapInPandas(counted, schema)
    model = cf.train_als(latest_ratings(ratings), rank=3, iters=2)
    assert read.value == len(rows)
    # Each user's vector goes to every block of movies in every iteration.
    assert model.itemFactors.rdd.getNumPartitions() <= 5


def test_approx_distinct_raters_error(spark):
    d = sf_dir("sf0.01")
    est = {r.mid: r.raters for r in statistics.approx_distinct_raters(spark, d).collect()}
    acc = inputs.accepted_ratings(spark, d)
    exact = {r.mid: r.n for r in acc.groupBy("mid").agg(F.countDistinct("uid").alias("n")).collect()}
    assert set(est) == set(exact)
    close = sum(1 for m in exact if abs(est[m] - exact[m]) <= 0.05 * exact[m])
    assert close >= 0.95 * len(exact)
    assert all(abs(est[m] - exact[m]) <= max(0.1 * exact[m], 2) for m in exact)


def test_approx_quantiles_positions(spark):
    d = sf_dir("sf0.01")
    got = {r.mid: r for r in statistics.approx_score_quantiles(spark, d).collect()}
    scores = defaultdict(list)
    for r in inputs.accepted_ratings(spark, d).select("mid", "score").collect():
        scores[r.mid].append(r.score)
    for mid, vals in scores.items():
        vals.sort()
        c = len(vals)
        assert got[mid]["count"] == c
        for q, v in ((0.5, got[mid].p50), (0.9, got[mid].p90)):
            exact_pos = math.ceil(q * c)
            ok = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ok and min(abs(p - exact_pos) for p in ok) <= 0.01 * c + 1


def test_format_round_trip(spark):
    d = sf_dir("odd")
    lines = realtime.format_rating_log(spark, d)
    ev = realtime.parse_rating_events(spark, d).where("NOT repeat")
    reparsed = rt.parse_events(rt.extract_payloads(lines))
    assert sorted(map(tuple, reparsed.collect())) == sorted(map(tuple, ev.drop("repeat").collect()))
    assert all("." in r.line.split("|")[2] for r in lines.collect())


def _register_brute_force(users, signups):
    def jhash(s):
        h = 0
        b = s.encode("utf-16-be")
        for i in range(0, len(b), 2):
            h = (h * 31 + int.from_bytes(b[i:i + 2], "big")) & 0xFFFFFFFF
        return h - (1 << 32) if h >= 1 << 31 else h

    names = {u.username for u in users}
    uids = {u.uid for u in users}
    def order(r):
        return (r.signed_up_at, r.username, r.password is not None, r.password or "")

    out = []
    for r in sorted(signups, key=order):
        h = jhash(r.username)
        if r.password is None:
            out.append((r.username, r.signed_up_at, False, None, "no_password"))
        elif r.username in names:
            out.append((r.username, r.signed_up_at, False, None, "taken"))
        elif h in uids:
            out.append((r.username, r.signed_up_at, False, None, "uid_collision"))
        else:
            names.add(r.username)
            uids.add(h)
            out.append((r.username, r.signed_up_at, True, h, None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_register_users_matches_sequential(spark, folder):
    d = sf_dir(folder)
    got = sorted(map(tuple, maintenance.register_users(spark, d).collect()), key=repr)
    want = _register_brute_force(inputs.raw(spark, d, "users").collect(), inputs.raw(spark, d, "signups").collect())
    assert got == want


def test_register_users_collisions(spark):
    users = spark.createDataFrame([(96354, "old", True, [], 1)], "uid bigint, username string, first boolean, pref_genres array<string>, timestamp bigint")
    # Made-up signups: 'Aa' and 'BB' share a hash; 'abc' hashes to an existing uid.
    signups = spark.createDataFrame([
        ("Aa", "p", "2025-03-01 00:00:00"), ("BB", "p", "2025-03-01 00:00:01"), ("abc", "p", "2025-03-01 00:00:02"),
        ("new", None, "2025-03-01 00:00:03"), ("new", "p", "2025-03-01 00:00:04"), ("new", "p", "2025-03-01 00:00:04"),
        ("old", "p", "2025-03-01 00:00:05"),
    ], "username string, password string, signed_up_at string").withColumn(
        "signed_up_at", F.col("signed_up_at").cast("timestamp_ntz"))
    decisions, new_users = cf_register(users, signups)
    got = sorted((r.username, r.accepted, r.reason) for r in decisions.collect())
    assert got == sorted([("Aa", True, None), ("BB", False, "uid_collision"), ("abc", False, "uid_collision"),
                          ("new", False, "no_password"), ("new", True, None), ("new", False, "taken"),
                          ("old", False, "taken")])
    assert sorted(r.username for r in new_users.collect()) == ["Aa", "new"]


def cf_register(users, signups):
    from reelrank.operators.maintenance import register_users

    return register_users(users, signups)


def test_nest_recs_round_trip(spark):
    d = sf_dir("sf0.01")
    flat = SiteData(spark, d).user_recs
    nested = routes.nest_recs(spark, d)
    back = ranking.unnest_recs(nested)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, flat.collect()))


def test_no_row_udfs_or_cartesian_in_user_recs(spark):
    d = sf_dir("sf0.01")
    plan = cf.user_recs(inputs.accepted_ratings(spark, d), inputs.user_factors(spark, d), inputs.movie_factors(spark, d))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_guess_route_uses_one_source_per_request(spark):
    d = sf_dir("sf0.01")
    site = SiteData(spark, d)
    rows = routes.guess_route(spark, d, site).collect()
    reqs = {r.req_id: r for r in site.requests("guess").join(
        site.users.select("username", "uid"), "username").collect()}
    movies = {r.mid for r in site.movies.select("mid").collect()}
    by_req = defaultdict(list)
    for r in rows:
        by_req[r.req_id].append(r)
    sizes = {6 if r.num is None else r.num for r in reqs.values()}
    hybrid = {n: {(r.uid, r.rank): r.mid for r in routes.hybrid_recs(spark, d, n, site=site).collect() if r.mid in movies}
              for n in sizes if n > 0}
    assert max(len(got) for got in by_req.values() if got[0].source == "hybrid") > 6
    for req_id, got in by_req.items():
        assert len({r.source for r in got}) == 1
        k = reqs[req_id].num if reqs[req_id].num is not None else 6
        assert all(r.rank <= k and r.mid in movies for r in got)
        if got[0].source == "hybrid":
            assert {r.rank: r.mid for r in got} == {n: m for (u, n), m in hybrid[k].items() if u == reqs[req_id].uid}
        else:
            assert not any(u == reqs[req_id].uid for u, _ in hybrid[k])


def test_serve_api_requests_covers_each_route(spark):
    d = sf_dir("sf0.01")
    site = SiteData(spark, d)
    served = routes.serve_api_requests(spark, d)
    counts = {r.route: r["count"] for r in served.groupBy("route").count().collect()}
    assert counts["info"] == routes.lookup_movies(spark, d, site).count()
    assert counts["stat"] == routes.stat_route(spark, d, site).count()
    assert counts["wish"] == routes.wish_route(spark, d, site).count()
    assert counts["same"] == routes.same_route(spark, d, site).count()
    assert counts["tag"] + counts.get("mytag", 0) == routes.lookup_tags(spark, d, site).count()


def test_catalogue_is_numbered_in_several_tasks(spark):
    rows = spark.range(2000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("day"), F.col("id").alias("mid"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        got = ranking.number_rows(rows, [F.desc_nulls_last("day"), F.asc("mid")]).collect()
    finally:
        spark.conf.unset(coalesce)
    want = sorted(rows.collect(), key=lambda r: (r.day is None, -(r.day or 0), r.mid))
    assert [(r.day, r.mid) for r in sorted(got, key=lambda r: r.rank)] == [tuple(r) for r in want]
    assert sorted(r.rank for r in got) == list(range(1, 2001))
    plan = insights.newest_by_release_date(spark, sf_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "row_number" not in plan

"""Small cases with answers worked out by hand."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.constants import SIMILARITY_THRESHOLD
from reelrank.functions.text import java_string_hash
from reelrank.operators import catalog, maintenance, realtime, search, stats
from reelrank.operators import collaborative as cf
from reelrank.operators.similarity import cosine_pairs
from reelrank.sources.ingest import clean_movies
from reelrank.streaming.recent_state import keep_newest


def _sims(spark, pairs):
    rows = [(a, b, s) for a, b, s in pairs] + [(b, a, s) for a, b, s in pairs]
    df = spark.createDataFrame(rows, "src_mid bigint, mid bigint, score double")
    return df.where(F.col("score") > SIMILARITY_THRESHOLD).withColumn("rank", F.lit(1))


@pytest.fixture(scope="module")
def example_sims(spark):
    return _sims(spark, [(1, 2, .95), (1, 10, .9), (2, 10, .8), (3, 10, .7), (1, 11, .65), (1, 12, .61), (3, 12, .6)])


def _events(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, uid bigint, mid bigint, score double, timestamp bigint")


def test_realtime_score_example(spark, example_sims):
    # User 7 rates movie 3 as 2.0, movie 2 as 4.0, then movie 1 as 5.0.
    ev = _events(spark, [(1, 7, 3, 2.0, 100), (2, 7, 2, 4.0, 200), (3, 7, 1, 5.0, 300)])
    no_ratings = spark.createDataFrame([], "uid bigint, mid bigint, score double, timestamp bigint")
    got = {r.mid: r.score for r in realtime.realtime_recs(ev, no_ratings, example_sims).collect()}
    assert set(got) == {10, 11, 12}
    assert got[10] == pytest.approx((.9 * 5 + .8 * 4 + .7 * 2) / 3 + math.log10(2), abs=1e-9)
    assert got[10] == pytest.approx(3.334363, abs=1e-6)
    assert got[11] == pytest.approx(3.25)
    assert got[12] == pytest.approx(3.05)


def test_trigger_without_neighbours_clears_list(spark, example_sims):
    stored = spark.createDataFrame([(7, 1, 10, 3.3), (8, 1, 11, 2.0)], "uid bigint, rank int, mid bigint, score double")
    ev = _events(spark, [(1, 7, 999, 4.0, 100)])
    no_ratings = spark.createDataFrame([], "uid bigint, mid bigint, score double, timestamp bigint")
    fresh = realtime.realtime_recs(ev, no_ratings, example_sims)
    out = realtime.replace_user_recs(stored, ev.select("uid"), fresh)
    assert [(r.uid, r.mid) for r in out.collect()] == [(8, 11)]


def test_genre_membership_substrings(spark):
    movies = spark.createDataFrame([(1, "Musical"), (2, "TV Movie"), (3, "")], "mid bigint, genres string")
    got = sorted((r.mid, r.genre) for r in stats.genre_membership(movies).collect())
    assert got == [(1, "Music"), (2, "Tv")]


def test_cosine_pairs_skip_zero_vectors(spark):
    vecs = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0])], "id bigint, v array<double>"
    )
    got = sorted((r.src, r.dst, round(r.score, 6)) for r in cosine_pairs(vecs, "id", "v", 0.6).collect())
    assert got == [(1, 2, 0.707107), (2, 1, 0.707107), (2, 3, 0.707107), (3, 2, 0.707107)]


def test_cosine_pairs_many_blocks_equal_one_block(spark):
    rows = [(i, [math.cos(i * 0.37), math.sin(i * 0.37), (i % 5) / 5.0]) for i in range(300)]
    vecs = spark.createDataFrame(rows, "id bigint, v array<double>")
    one = sorted(map(tuple, cosine_pairs(vecs, "id", "v", 0.6, block_rows=1000).collect()))
    many = sorted(map(tuple, cosine_pairs(vecs, "id", "v", 0.6, block_rows=17).collect()))
    assert len(one) == len(many) and all(a[:2] == b[:2] and abs(a[2] - b[2]) < 1e-12 for a, b in zip(one, many))


def test_hydrate_unrated_and_unknown(spark):
    recs = spark.createDataFrame([(7, 1, 1, 2.0), (7, 2, 99, 1.0)], "uid bigint, rank int, mid bigint, score double")
    movies = clean_movies(spark.createDataFrame([(1, "A", "Drama")], "mid bigint, name string, genres string")
                          .select("mid", "name", F.lit("").alias("descri"), F.lit("").alias("timelong"),
                                  F.lit("").alias("issue"), F.lit("").alias("shoot"), F.lit("").alias("language"),
                                  "genres", F.lit("").alias("actors"), F.lit("").alias("directors")))
    avgs = spark.createDataFrame([], "mid bigint, avg double")
    out = catalog.hydrate(recs, movies, avgs).collect()
    assert [(r.mid, r.avg) for r in out] == [(1, 0.0)]


def test_histogram_zero_filled(spark):
    ratings = spark.createDataFrame([(1, 1, 0.5, 1), (1, 2, 5.0, 1), (1, 3, 5.0, 1)], "uid bigint, mid bigint, score double, timestamp bigint")
    got = {r.bin: r["count"] for r in stats.rating_histogram(ratings).collect()}
    assert got[0.5] == 1 and got[5.0] == 2 and sum(1 for v in got.values() if v == 0) == 8


def test_rmse_example(spark):
    actual = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (1, 3, 5.0)], "uid bigint, mid bigint, score double")
    pred = spark.createDataFrame([(1, 1, 3.0), (1, 2, 4.0)], "uid bigint, mid bigint, prediction double")
    row = cf.rmse(actual, pred).first()
    assert row.pairs == 2 and row.rmse == pytest.approx(1.581139, abs=1e-6)
    empty = cf.rmse(actual, pred.where("false")).first()
    assert empty.pairs == 0 and empty.rmse is None


def test_month_boundary(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 1704067199), (1, 1, 4.0, 1704067200)], "uid bigint, mid bigint, score double, timestamp bigint")
    assert sorted(r.yearmonth for r in stats.rating_months(ratings).collect()) == [202312, 202401]


def test_upsert_keeps_first_timestamp(spark):
    base = spark.createDataFrame([(1, 7, 2.0, 10)], "uid bigint, mid bigint, score double, timestamp bigint")
    changes = _events(spark, [(5, 1, 7, 4.5, 20), (6, 2, 8, 3.0, 30), (7, 2, 8, 1.0, 40)])
    got = sorted(map(tuple, maintenance.upsert_ratings(base, changes).collect()))
    assert got == [(1, 7, 4.5, 10), (2, 8, 1.0, 30)]
    twice = sorted(map(tuple, maintenance.upsert_ratings(maintenance.upsert_ratings(base, changes), changes).collect()))
    assert twice == got


def test_java_string_hash(spark):
    df = spark.createDataFrame([("abc",), ("user1",), ("polygenelubricants",)], "s string")
    assert [r.h for r in df.select(java_string_hash("s").alias("h")).collect()] == [96354, 111578566, -2147483648]


def test_payload_rejects(spark):
    # Made-up log lines: no marker, an empty payload, three fields, a comma decimal, a good one.
    lines = spark.createDataFrame([
        (1, "INFO nothing here"),
        (2, "INFO x : MOVIE_RATING_PREFIX:   "),
        (3, "INFO x : MOVIE_RATING_PREFIX:3|7|4.5"),
        (4, "INFO x : MOVIE_RATING_PREFIX:3|7|4,5|1704067207"),
        (5, "INFO x : MOVIE_RATING_PREFIX: 3|7|4.5|1704067207000 "),
        (6, "INFO x : movie_rating_prefix:3|7|4.5|1704067207"),
    ], "seq bigint, line string")
    payloads = realtime.extract_payloads(lines)
    rejects = {r.seq: r.reason for r in realtime.payload_rejects(payloads).collect()}
    assert rejects == {2: "empty", 3: "field_count", 4: "bad_number"}
    ev = realtime.parse_events(payloads).collect()
    assert [(r.seq, r.uid, r.mid, r.score, r.timestamp) for r in ev] == [(5, 3, 7, 4.5, 1704067207)]


def test_history_keeps_forty_and_scoring_reads_twenty(spark):
    ev = _events(spark, [(i, 1, 100 + i, 4.0, 1000 + i) for i in range(45)])
    hist = keep_newest(ev.toPandas(), 40)
    assert len(hist) == 40 and hist.seq.min() == 5
    recent = realtime.recent_ratings(ev, 20)
    assert recent.count() == 20 and recent.where("pos = 1").first().seq == 44


def test_history_in_pieces_equals_whole(spark):
    rows = [(i, 1, 100 + (i % 7), float(i % 5), 1000 + (i * 37) % 50) for i in range(120)]
    rows += [(200 + i, 1, r[2], r[3], r[4]) for i, r in enumerate(rows[:30])]  # repeats delivered again later
    ev = _events(spark, rows)
    whole = [(r.seq, r.mid, r.score, r.timestamp) for r in realtime.recent_ratings(ev, 40).orderBy("pos").collect()]
    events = ev.toPandas()
    hist = events.iloc[:0]
    for lo in range(0, 150, 25):
        hist = keep_newest(pd.concat([hist, events.iloc[lo:lo + 25]]), 40)
    assert list(hist.head(40)[["seq", "mid", "score", "timestamp"]].itertuples(index=False, name=None)) == whole


def test_online_changes_in_any_order_and_repeated(spark):
    base = spark.createDataFrame([(1, 5, 2.0, 10), (1, 6, 3.0, 11)], "uid long, mid long, score double, timestamp long")
    rows = [(4, 1, 5, 4.0, 20), (2, 1, 5, 1.0, 21), (9, 2, 5, 5.0, 30), (3, 2, 5, 0.5, 31), (7, 2, 5, 1.5, 32)]
    want = [(1, 5, 4.0, 10), (1, 6, 3.0, 11), (2, 5, 5.0, 31)]
    for cut in ([0, 1, 2, 3, 4], [4, 3, 2, 1, 0, 0, 4], [2, 0, 2, 3, 1]):
        table = maintenance.before_online_changes(base)
        for i in cut:
            changes = maintenance.merge_online_changes(maintenance.online_changes(_events(spark, [rows[i]])))
            table = maintenance.apply_online_changes(table, changes).checkpoint()
        assert sorted(map(tuple, table.select("uid", "mid", "score", "timestamp").collect())) == want


def test_similar_words_equal_all_pairs(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcé") for _ in range(draw.randint(1, 9)))
    words = spark.createDataFrame([(w,) for w in [*(word() for _ in range(200)), "", "a" * 40, None]], "q string")
    terms = spark.createDataFrame([(w,) for w in {*(word() for _ in range(200)), "a" * 39, "b"}], "term string")
    edits = F.levenshtein("q", "term")
    want = words.where("q <> ''").distinct().crossJoin(terms).where(edits <= search.allowed_edits(F.length("q"))).select("q", "term", edits)
    got = search.similar_words(words, terms)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_fuzzy_genre_examples(spark):
    movies = spark.createDataFrame([(1, "Drama"), (2, "Drama|Comedy"), (3, "Tv movie")], "mid bigint, genres string")
    scored = search.scored_postings(search.build_index(movies, ("genres",)))
    q = spark.createDataFrame([(1, "dramma"), (2, "darma"), (3, "tx"), (4, " TV ")], "req_id bigint, text string")
    got = {}
    for r in search.fuzzy_search(q, scored).collect():
        got.setdefault(r.req_id, []).append(r.mid)
    assert sorted(got[1]) == [1, 2] and 2 not in got and 3 not in got and got[4] == [3]


def _ranked(rows, n):
    """(req_id, rank, mid) of the best `n` of (req_id, mid, score) rows, ties by smaller mid."""
    place, out = {}, []
    for req, mid, _ in sorted(rows, key=lambda r: (r[0], -round(r[2], 9), r[1])):
        place[req] = place.get(req, 0) + 1
        out += [(req, place[req], mid)] if place[req] <= n else []
    return out


def test_searches_keep_the_best_movies_without_listing_every_match(spark):
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choice(["red", "sea", "sun", "ice", "dramas"]) for _ in range(n))
    movies = spark.createDataFrame([(i, text(2), text(5)) for i in range(60)], "mid bigint, name string, descri string")
    scored = search.scored_postings(search.build_index(movies, ("name", "descri"))).checkpoint()
    asked = [(i, t) for i, t in enumerate(["red", "RED", "sun  ice sun", "ice sun", "sea red ice", "none", "", None, "drama"] * 30)]
    queries = spark.createDataFrame(asked, "req_id bigint, text string")
    postings = [tuple(r) for r in scored.select("field", "term", "mid", "bm25").collect()]
    sums = {}
    for req, t in asked:
        for field, term, mid, bm25 in postings:
            if term in set((t or "").lower().split()):
                sums[req, mid, field] = sums.get((req, mid, field), 0) + bm25
    best = {}
    for (req, mid, _), s in sums.items():
        best[req, mid] = max(s, best.get((req, mid), 0))
    got = search.search(queries, scored, 7)
    assert sorted((r.req_id, r["rank"], r.mid) for r in got.collect()) == _ranked([(*k, s) for k, s in best.items()], 7)
    # Small blocks give the same best movies, and no more than 7 rows a query and block.
    words = spark.createDataFrame([("ice sun",), ("red",), ("ice red sea",)], "q string")
    blocks = search._query_blocks(words, scored, 7, query_rows=2, movie_rows=20)
    assert 0 < blocks.count() <= 3 * 3 * 7
    top = blocks.where("q = 'ice sun'").collect()
    assert [m for _, _, m in _ranked([(0, r.mid, r.score) for r in top], 7)] == [
        m for req, _, m in _ranked([(*k, s) for k, s in best.items()], 7) if req == 3]


def test_fuzzy_search_ranks_by_the_best_term_of_each_movie(spark):
    draw = random.Random(4)
    words = ["drama", "dramas", "dram", "comedy", "war"]
    movies = spark.createDataFrame([(i, "|".join(draw.choices(words, k=draw.randint(1, 4)))) for i in range(80)], "mid bigint, genres string")
    scored = search.scored_postings(search.build_index(movies, ("genres",))).checkpoint()
    asked = [(i, t) for i, t in enumerate(["drama", "Drama ", "dramma", "wars", "x"] * 20)]
    edits = {("drama", "drama"): 0, ("drama", "dramas"): 1, ("drama", "dram"): 1, ("dramma", "drama"): 1,
             ("dramma", "dramas"): 2, ("dramma", "dram"): 2, ("wars", "war"): 1}
    best = {}
    for r in scored.collect():
        for req, t in asked:
            q = t.strip().lower()
            if (q, r.term) in edits:
                s = r.bm25 * (1 - edits[q, r.term] / min(len(q), len(r.term)))
                best[req, r.mid] = max(s, best.get((req, r.mid), 0))
    got = search.fuzzy_search(spark.createDataFrame(asked, "req_id bigint, text string"), scored, 6)
    assert sorted((r.req_id, r["rank"], r.mid) for r in got.collect()) == _ranked([(*k, s) for k, s in best.items()], 6)


def test_delete_without_cascade(spark):
    tags = spark.createDataFrame([(1, 5, "dark", 1), (1, 5, "dark", 2), (2, 5, "dark", 3), (1, 6, "x", 4)],
                                 "uid bigint, mid bigint, tag string, timestamp bigint")
    keys = spark.createDataFrame([(1, 5, "dark")], "uid bigint, mid bigint, tag string")
    left = maintenance.delete_rows(tags, keys, ["uid", "mid", "tag"]).collect()
    assert sorted((r.uid, r.mid, r.tag) for r in left) == [(1, 6, "x"), (2, 5, "dark")]


def test_lookup_users_by_uid(spark):
    users = spark.createDataFrame([(1, "ann"), (2, "Bob ")], "uid bigint, username string")
    reqs = spark.createDataFrame([(10, 2), (11, 3)], "req_id bigint, uid bigint")
    got = sorted(map(tuple, catalog.lookup_users(reqs, users, by="uid").collect()))
    assert got == [(10, 2, True, "Bob "), (11, 3, False, None)]
    named = spark.createDataFrame([(12, "bob"), (13, "ann"), (14, None)], "req_id bigint, username string")
    got = sorted(map(tuple, catalog.lookup_users(named, users).collect()))
    assert got == [(12, "bob", False, None), (13, "ann", True, 1)]


def test_answers_with_a_movies_tags_are_shared_by_many_tasks_and_numbered(spark):
    tags = spark.range(500).select((F.col("id") % 50).alias("uid"), F.lit(7).cast("long").alias("mid"),
                                   F.concat(F.lit("t"), F.col("id")).alias("tag"), (1000 - F.col("id")).alias("timestamp"))
    users = spark.createDataFrame([(3, "ann")], "uid bigint, username string")
    asked = spark.createDataFrame([(1, "tag", 7, None), (2, "tag", 7, "ann"), (3, "mytag", 7, "ann"), (4, "mytag", 7, "bob")],
                                  "req_id bigint, route string, mid bigint, username string")
    plain, numbered = catalog.lookup_tags(asked, users, tags), catalog.lookup_tags(asked, users, tags, numbered=True)
    assert plain.columns == ["req_id", "uid", "mid", "tag", "timestamp"]
    assert plain.where("req_id = 1").groupBy(F.spark_partition_id()).count().count() > 30
    assert sorted(plain.collect()) == sorted(numbered.select(plain.columns).collect())
    got = {}
    for r in numbered.orderBy("req_id", "rank").collect():
        got.setdefault((r.req_id, r.route), []).append((r["rank"], r.timestamp))
    every = [(k, 500 + k) for k in range(1, 501)]
    own = [(k, t) for k, t in enumerate(range(547, 1001, 50), 1)]
    assert got == {(1, "tag"): every, (2, "tag"): every, (3, "mytag"): own}


def test_movies_with_scores_drops_unrated(spark):
    movies = spark.createDataFrame([(1, "A"), (2, "B")], "mid bigint, name string")
    avgs = spark.createDataFrame([(1, 3.5), (9, 2.0)], "mid bigint, avg double")
    assert [(r.mid, r.avg) for r in catalog.movies_with_scores(movies, avgs).collect()] == [(1, 3.5)]

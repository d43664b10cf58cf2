"""Readers, writers and versioned tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from reelrank.sources import delimited, ingest
from reelrank.sources.tables import RecentVersions, latest_version, list_versions, read_version, write_version


def _write_lines(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_movie_text_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="reelrank-text-")
    # Made-up catalogue lines in the '^' format, one with commas and quotes in the description.
    lines = [
        '7^Harbour Lights^A pilot, "retired", returns.^98 minutes^2001-03-20^2000^English^Drama|Science fiction^A One|B Two^C Three',
        "8^Quiet Field ^^^^^^^^",
        "not a movie line",
    ]
    good, bad = delimited.read_movies_text(spark, _write_lines(folder, "movies.txt", lines))
    rows = {r.mid: r for r in ingest.clean_movies(good).collect()}
    assert rows[7].descri == 'A pilot, "retired", returns.'
    assert rows[7].genres == "Drama|Science fiction"
    assert rows[8].name == "Quiet Field" and rows[8].descri == ""
    assert bad.count() == 1
    out = os.path.join(folder, "out")
    delimited.write_text(good, out, "^")
    again, _ = delimited.read_movies_text(spark, out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, good.collect()))


def test_rating_and_user_text(spark):
    folder = tempfile.mkdtemp(prefix="reelrank-text-")
    ratings, bad = delimited.read_ratings_text(
        spark, _write_lines(folder, "ratings.csv", ["3,7,4.5,1700000000", "3,x,4.5,1", "4,7,4.0,1700000000000"])
    )
    clean = ingest.clean_ratings(ratings).orderBy("uid").collect()
    assert [(r.uid, r.mid, r.score, r.timestamp) for r in clean] == [(3, 7, 4.5, 1700000000), (4, 7, 4.0, 1700000000)]
    assert bad.count() == 1
    users, _ = delimited.read_users_text(
        spark, _write_lines(folder, "users.csv", ["3,user3,unused,false,Drama|Tv movie,10000000", "4,user4,unused,true,,10000000"])
    )
    prefs = {r.uid: r.pref_genres for r in ingest.clean_users(users).collect()}
    assert prefs == {3: ["Drama", "Tv movie"], 4: []}


def test_versions_publish_only_complete(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="reelrank-versions-"), "t")
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    write_version(df, root, 0)
    write_version(df.where("id > 2"), root, 3)
    os.makedirs(os.path.join(root, "v=7"))  # a version without its commit marker is ignored
    assert list_versions(spark, root) == [0, 3]
    assert latest_version(spark, root) == 3
    assert latest_version(spark, root, below=3) == 0
    assert read_version(spark, root, 3).count() == 2


def test_recent_versions_keep_what_a_repeated_batch_reads(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="reelrank-versions-"), "t")
    rows = lambda n: spark.createDataFrame([(n,)], "v long")
    write_version(rows(0), root, 0)  # of an earlier run, so it stays
    table = RecentVersions(root)
    for n in (1, 2, 2, 3, 4, 4):  # versions 2 and 4 are written again, as after a failure
        table.write(rows(n), n)
        assert latest_version(spark, root) == n and latest_version(spark, root, below=n) == n - 1
    assert list_versions(spark, root) == [0, 3, 4]
    assert read_version(spark, root, 4).first().v == 4


def test_ingest_quarantine_counts(spark):
    from reelrank.plans import loading

    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = tempfile.mkdtemp(prefix="reelrank-ingest-")
    clean = loading.ingest_ratings(spark, data, out)
    everything = spark.read.parquet(os.path.join(out, "ratings"))
    raw = spark.read.parquet(os.path.join(data, "ratings.parquet"))
    rejected = everything.where("reason <> 'accepted'")
    assert clean.columns == ["uid", "mid", "score", "timestamp"]
    assert clean.count() + rejected.count() == raw.count()
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"null_field", "off_scale"} and reasons
    assert rejected.where("reason = 'off_scale' AND score IN (0.0, 6.0, 10.0)").count() > 0

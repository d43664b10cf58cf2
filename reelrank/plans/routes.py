"""Answers to the site's read requests, every request of a route in one job.

Each route is a join of the request table against the published lists;
a single user's request is simply a one-row request table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.constants import DEFAULT_PAGE_SIZE
from reelrank.operators import blend, catalog, stats
from reelrank.operators import collaborative as cf
from reelrank.operators import ranking
from reelrank.operators.joins import anti_join_large
from reelrank.operators import realtime as rt
from reelrank.operators import search as srch
from reelrank.plans import inputs
from reelrank.plans.factors import (
    ITEM_SIMILARITY_FROM_FACTORS_SQL,
    ITEM_SIMILARITY_SQL_BODY,
    USER_RECS_FROM_FACTORS_SQL,
)
from reelrank.plans.realtime import PAYLOADS_SQL, SCORE_CANDIDATES_SQL
from reelrank.plans.search import MORE_LIKE_THIS_SQL
from reelrank.plans.site import SiteData
from reelrank.plans.sql_common import ACCEPTED_RATINGS, AVERAGES, CLEAN_MOVIES, CLEAN_TAGS, CLEAN_USERS, LATEST_RATINGS
from reelrank.plans.statistics import GENRE_TOP_MOVIES_SQL
from reelrank.sources.tables import materialize, publish, table_path


def _page_size(col: str = "num") -> F.Column:
    return F.coalesce(F.col(col), F.lit(DEFAULT_PAGE_SIZE))


def _site(spark: SparkSession, data_dir: str, site: SiteData | None) -> SiteData:
    return site if site is not None else SiteData(spark, data_dir)


# ---------------------------------------------------------------- lookups
def lookup_users(spark: SparkSession, data_dir: str, site: SiteData | None = None) -> DataFrame:
    """Each named request resolved to a user id, with an existence flag."""
    s = _site(spark, data_dir, site)
    return catalog.lookup_users(s.requests(), s.users)


LOOKUP_USERS_SQL = """SELECT r.req_id, r.username, u.uid IS NOT NULL AS found, u.uid
FROM api_requests r LEFT JOIN users u ON u.username = r.username WHERE r.username IS NOT NULL"""


def lookup_movies(spark: SparkSession, data_dir: str, site: SiteData | None = None) -> DataFrame:
    """Movie detail requests with catalogue fields, average score and existence."""
    s = _site(spark, data_dir, site)
    return catalog.lookup_movies(s.requests("info"), s.movies, s.averages)


LOOKUP_MOVIES_SQL = f"""WITH {ACCEPTED_RATINGS}, {AVERAGES}, {CLEAN_MOVIES[1:]}
SELECT r.req_id, r.mid, m.mid IS NOT NULL AS found, m.name, m.genres, m.issue,
       CASE WHEN m.mid IS NOT NULL THEN coalesce(a.avg, 0.0) END AS avg
FROM api_requests r LEFT JOIN clean_movies m ON m.mid = r.mid LEFT JOIN averages a ON a.mid = r.mid
WHERE r.route = 'info'"""


def lookup_ratings(spark: SparkSession, data_dir: str, site: SiteData | None = None) -> DataFrame:
    """The caller's current rating of each requested movie, and whether one exists."""
    s = _site(spark, data_dir, site)
    return catalog.lookup_ratings(s.requests(), s.users, s.accepted)


LOOKUP_RATINGS_SQL = f"""WITH {LATEST_RATINGS}
SELECT r.req_id, u.uid, r.mid, l.uid IS NOT NULL AS found, l.score, l."timestamp"
FROM api_requests r JOIN users u ON u.username = r.username
LEFT JOIN latest l ON l.uid = u.uid AND l.mid = r.mid
WHERE r.mid IS NOT NULL"""


def lookup_tags(spark: SparkSession, data_dir: str, site: SiteData | None = None, numbered: bool = False) -> DataFrame:
    """All tags of a requested movie, or the caller's own tags on it; `numbered` adds their route and rank."""
    s = _site(spark, data_dir, site)
    return catalog.lookup_tags(s.requests("tag", "mytag"), s.users, s.tags, numbered)


LOOKUP_TAGS_SQL = f"""WITH {CLEAN_TAGS}
SELECT r.req_id, t.uid, t.mid, t.tag, t."timestamp" FROM api_requests r JOIN clean_tags t ON t.mid = r.mid
WHERE r.route = 'tag'
UNION ALL
SELECT r.req_id, t.uid, t.mid, t.tag, t."timestamp" FROM api_requests r JOIN users u ON u.username = r.username
JOIN clean_tags t ON t.mid = r.mid AND t.uid = u.uid WHERE r.route = 'mytag'"""


def rated_movies(spark: SparkSession, data_dir: str, site: SiteData | None = None) -> DataFrame:
    """My-ratings requests: every catalogue movie the caller rated, with the caller's current score."""
    s = _site(spark, data_dir, site)
    return catalog.rated_movies(s.requests("myrate"), s.users, s.accepted, s.movies)


RATED_MOVIES_SQL = f"""WITH {LATEST_RATINGS}, {CLEAN_MOVIES[1:]}
SELECT r.req_id, l.mid, m.name, l.score FROM api_requests r JOIN users u ON u.username = r.username
JOIN latest l ON l.uid = u.uid JOIN clean_movies m ON m.mid = l.mid WHERE r.route = 'myrate'"""


def stat_route(spark: SparkSession, data_dir: str, site: SiteData | None = None) -> DataFrame:
    """Rating-chart requests: the caller's count of accepted ratings at each half-star value.

    Only the callers' ratings are aggregated (semi join on the caller ids).
    """
    s = _site(spark, data_dir, site)
    reqs = catalog.callers(s.requests("stat"), s.users).select("req_id", F.col("caller").alias("uid"))
    mine = s.accepted.join(reqs.select("uid").distinct(), "uid", "left_semi")
    counts = mine.groupBy("uid").agg(
        *[F.count_if(F.col("score") == F.lit(b)).alias(f"b{i}") for i, b in enumerate(stats.HALF_STAR_SCORES)]
    )
    filled = reqs.join(counts, "uid", "left").fillna(0, [f"b{i}" for i in range(10)])
    return stats.unpivot_bins(filled.drop("uid"), "req_id")


STAT_ROUTE_SQL = f"""WITH {ACCEPTED_RATINGS},
c AS (SELECT r.req_id, u.uid FROM api_requests r JOIN users u ON u.username = r.username WHERE r.route = 'stat'),
bins AS (SELECT unnest([0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]) AS bin)
SELECT c.req_id, bins.bin, count(a.uid) AS count FROM c CROSS JOIN bins
LEFT JOIN accepted a ON a.uid = c.uid AND a.score = bins.bin GROUP BY c.req_id, bins.bin"""


# ---------------------------------------------------------------- offline lists
def hydrate_recs(spark: SparkSession, data_dir: str, site: SiteData | None = None) -> DataFrame:
    """Offline user lists with movie name, genres and average score; unknown movies drop out."""
    s = _site(spark, data_dir, site)
    hydrated = catalog.hydrate(s.user_recs, s.movies, s.averages)
    return hydrated.select("uid", "rank", "mid", "score", "name", "genres", "avg")


HYDRATE_RECS_SQL = f"""WITH ur AS ({USER_RECS_FROM_FACTORS_SQL}), {ACCEPTED_RATINGS[1:]}, {AVERAGES[1:]}, {CLEAN_MOVIES[1:]}
SELECT ur.uid, ur.rank, ur.mid, ur.score, m.name, m.genres, coalesce(a.avg, 0.0) AS avg
FROM ur JOIN clean_movies m ON m.mid = ur.mid LEFT JOIN averages a ON a.mid = ur.mid"""


def nest_recs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the offline user lists as one nested (mid, score) array per user."""
    out = out_dir or table_path(spark, "export")
    return publish(ranking.nest_recs(SiteData(spark, data_dir).user_recs), f"{out}/user_recs_nested")


def exclude_rated(spark: SparkSession, data_dir: str, site: SiteData | None = None) -> DataFrame:
    """Offline user lists without the movies the user ever rated, offline or online."""
    s = _site(spark, data_dir, site)
    return anti_join_large(s.user_recs, rt.rated_set(s.accepted, s.events), ["uid", "mid"])


EXCLUDE_RATED_SQL = f"""WITH ur AS ({USER_RECS_FROM_FACTORS_SQL}),
{PAYLOADS_SQL[1:]},
{ACCEPTED_RATINGS[1:]}
SELECT * FROM ur WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT uid, mid FROM accepted UNION ALL SELECT uid, mid FROM ev) r WHERE r.uid = ur.uid AND r.mid = ur.mid)"""


def same_route(spark: SparkSession, data_dir: str, site: SiteData | None = None) -> DataFrame:
    """Similar-movie requests: the requested movie's best neighbours by factor cosine."""
    s = _site(spark, data_dir, site)
    reqs = s.requests("same").select("req_id", F.col("mid").alias("src_mid"), _page_size().alias("k"))
    return reqs.join(s.similarity, "src_mid").where(F.col("rank") <= F.col("k")).select("req_id", "rank", "mid", "score")


SAME_ROUTE_SQL = f"""WITH {ITEM_SIMILARITY_SQL_BODY}
SELECT r.req_id, s.rank, s.mid, s.score FROM api_requests r JOIN sims s ON s.src_mid = r.mid
WHERE r.route = 'same' AND s.rank <= coalesce(r.num, 6)"""


def cold_start_recs(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 0,
                    site: SiteData | None = None) -> DataFrame:
    """Genre fallback lists for users without offline recommendations."""
    s = _site(spark, data_dir, site)
    return blend.cold_start_recs(s.users, s.user_recs, s.genre_top, n, seed)


COLD_START_RECS_SQL = f"""WITH ur AS ({USER_RECS_FROM_FACTORS_SQL}),
gt AS ({GENRE_TOP_MOVIES_SQL}),
{CLEAN_USERS[1:]},
pick AS (SELECT uid, split_part(pref_genres[CAST(((uid % len(pref_genres)) + len(pref_genres)) % len(pref_genres) AS BIGINT) + 1], ' ', 1) AS genre
         FROM clean_users WHERE len(pref_genres) > 0 AND uid NOT IN (SELECT uid FROM ur))
SELECT p.uid, gt.rank, gt.mid, gt.avg FROM pick p JOIN gt ON gt.genre = p.genre WHERE gt.rank <= 10"""


# ---------------------------------------------------------------- blended lists
def hybrid_recs(spark: SparkSession, data_dir: str, n: int = DEFAULT_PAGE_SIZE,
                site: SiteData | None = None) -> DataFrame:
    """Weighted blend of factor neighbours and text neighbours of the user's latest rated movie and the real-time list.

    Text neighbours are computed only for movies that are some user's seed.
    """
    s = _site(spark, data_dir, site)
    return blended_lists(s, s.users.select("uid", F.lit(n).alias("n"))).drop("n")


def blended_lists(s: SiteData, wanted: DataFrame) -> DataFrame:
    """The blended list of every wanted (uid, n)."""
    seeds = materialize(blend.latest_rated_movie(s.accepted).join(wanted.select("uid").distinct(), "uid", "left_semi"))
    text = srch.more_like_this(seeds.select(F.col("seed_mid").alias("mid")).distinct(), s.search_index, 100)
    return blend.hybrid_lists(wanted, seeds, s.similarity, text, s.realtime_recs)


HYBRID_RECS_SQL = f"""WITH sims AS ({ITEM_SIMILARITY_FROM_FACTORS_SQL}),
mlt AS ({MORE_LIKE_THIS_SQL}),
stream AS ({SCORE_CANDIDATES_SQL}),
{LATEST_RATINGS[1:]}, {CLEAN_USERS[1:]},
seeds AS (SELECT uid, arg_max(mid, ("timestamp", mid)) AS seed_mid FROM latest GROUP BY uid),
legs AS (
  SELECT u.uid, s.mid, s.score * 0.3 AS score, 1 AS leg
  FROM clean_users u JOIN seeds d ON d.uid = u.uid JOIN sims s ON s.src_mid = d.seed_mid WHERE s.rank <= 6
  UNION ALL
  SELECT u.uid, m.mid, m.score * 0.3, 2
  FROM clean_users u JOIN seeds d ON d.uid = u.uid JOIN mlt m ON m.src_mid = d.seed_mid WHERE m.rank <= 6
  UNION ALL
  SELECT u.uid, r.mid, r.score * 0.4, 3 FROM clean_users u JOIN stream r ON r.uid = u.uid WHERE r.rank <= 6),
cut AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, mid, leg) AS pos FROM legs),
firsts AS (SELECT *, row_number() OVER (PARTITION BY uid, mid ORDER BY pos) AS mpos FROM cut WHERE pos <= 6)
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY pos) AS INTEGER) AS rank, mid, score
FROM firsts WHERE mpos = 1"""


def wish_route(spark: SparkSession, data_dir: str, site: SiteData | None = None) -> DataFrame:
    """Wish-list requests: the caller's offline list, or the preferred-genre fallback, with movie details."""
    s = _site(spark, data_dir, site)
    reqs = catalog.callers(s.requests("wish"), s.users).select("req_id", F.col("caller").alias("uid"), _page_size().alias("k"))
    recs = s.user_recs
    cold = blend.cold_start_recs(s.users, recs, s.genre_top, 10, 0)
    lists = recs.select("uid", "rank", "mid", F.lit("cf").alias("source")).unionByName(
        cold.select("uid", "rank", "mid", F.lit("genre").alias("source"))
    )
    picked = reqs.join(lists, "uid").where(F.col("rank") <= F.col("k"))
    return catalog.hydrate(picked, s.movies, s.averages, ("name",)).select(
        "req_id", "rank", "mid", "source", "name", "avg"
    )


WISH_ROUTE_SQL = f"""WITH ur AS ({USER_RECS_FROM_FACTORS_SQL}),
cs AS ({COLD_START_RECS_SQL}),
{ACCEPTED_RATINGS[1:]}, {AVERAGES[1:]}, {CLEAN_MOVIES[1:]},
c AS (SELECT r.req_id, u.uid, coalesce(r.num, 6) AS k FROM api_requests r JOIN users u ON u.username = r.username
      WHERE r.route = 'wish'),
lists AS (SELECT uid, rank, mid, 'cf' AS source FROM ur UNION ALL SELECT uid, rank, mid, 'genre' FROM cs)
SELECT c.req_id, l.rank, l.mid, l.source, m.name, coalesce(a.avg, 0.0) AS avg
FROM c JOIN lists l ON l.uid = c.uid JOIN clean_movies m ON m.mid = l.mid LEFT JOIN averages a ON a.mid = l.mid
WHERE l.rank <= c.k"""


def home_lists_route(spark: SparkSession, data_dir: str, site: SiteData | None = None) -> DataFrame:
    """Hot, most-rated and newest lists for each request, cut to the request's size, with details.

    The lists are prefixes of one ordering each, so every list is computed
    once at the largest requested size and each request keeps its prefix.
    """
    s = _site(spark, data_dir, site)
    reqs = s.requests("hot", "rate", "new").select("req_id", "route", _page_size().alias("k"))
    largest = reqs.agg(F.max("k")).first()[0] or 0
    if largest <= 0:
        return reqs.select("req_id", F.lit(0).alias("rank"), F.lit(None).cast("bigint").alias("mid"),
                           F.lit(None).cast("string").alias("name"), F.lit(0.0).alias("avg")).where("false")
    accepted, movies, avgs = s.accepted, s.movies, s.averages
    lists = (
        stats.hot_movies(stats.monthly_rating_counts(accepted), largest).select("rank", "mid", F.lit("hot").alias("route"))
        .unionByName(stats.most_rated(stats.rating_counts(accepted), largest).select("rank", "mid", F.lit("rate").alias("route")))
        .unionByName(stats.new_movies(movies, avgs, largest).select("rank", "mid", F.lit("new").alias("route")))
    )
    picked = reqs.join(lists, "route").where(F.col("rank") <= F.col("k"))
    return catalog.hydrate(picked, movies, avgs, ("name",)).select("req_id", "rank", "mid", "name", "avg")


HOME_LISTS_ROUTE_SQL = f"""WITH {ACCEPTED_RATINGS[1:]}, {AVERAGES[1:]}, {CLEAN_MOVIES[1:]},
months AS (SELECT mid, CAST(year(to_timestamp("timestamp") AT TIME ZONE 'UTC') * 100
                        + month(to_timestamp("timestamp") AT TIME ZONE 'UTC') AS INTEGER) AS yearmonth FROM accepted),
mc AS (SELECT yearmonth, mid, count(*) AS count FROM months GROUP BY yearmonth, mid),
rc AS (SELECT mid, count(*) AS count FROM accepted GROUP BY mid),
lists AS (
  SELECT 'hot' AS route, row_number() OVER (ORDER BY yearmonth DESC, count DESC, mid) AS rank, mid FROM mc
  UNION ALL SELECT 'rate', row_number() OVER (ORDER BY count DESC, mid), mid FROM rc
  UNION ALL SELECT 'new', row_number() OVER (ORDER BY issue DESC, mid), mid FROM clean_movies)
SELECT r.req_id, CAST(l.rank AS INTEGER) AS rank, l.mid, m.name, coalesce(a.avg, 0.0) AS avg
FROM api_requests r JOIN lists l ON l.route = r.route AND l.rank <= coalesce(r.num, 6)
JOIN clean_movies m ON m.mid = l.mid LEFT JOIN averages a ON a.mid = l.mid
WHERE r.route IN ('hot', 'rate', 'new')"""


def guess_route(spark: SparkSession, data_dir: str, site: SiteData | None = None) -> DataFrame:
    """Home-page guess requests: the caller's blended list at the request's size, else the genre fallback, with details."""
    s = _site(spark, data_dir, site)
    reqs = catalog.callers(s.requests("guess"), s.users).select(
        "req_id", F.col("caller").alias("uid"), _page_size().alias("k")
    )
    callers = reqs.where("k > 0").select("uid", F.col("k").alias("n")).distinct()
    hybrid = materialize(blended_lists(s, callers))
    asking = s.users.join(callers.select("uid").distinct(), "uid", "left_semi")
    cold = blend.cold_start_recs(asking, hybrid, s.genre_top, 10, 0)
    columns = ["req_id", "uid", "k", "rank", "mid", "score", "source"]
    blended = reqs.join(hybrid.withColumnRenamed("n", "k"), ["uid", "k"]).withColumn("source", F.lit("hybrid"))
    fallback = reqs.join(cold.withColumnRenamed("avg", "score"), "uid").where(F.col("rank") <= F.col("k")).withColumn(
        "source", F.lit("genre"))
    picked = blended.select(columns).unionByName(fallback.select(columns))
    return catalog.hydrate(picked, s.movies, s.averages, ("name", "genres")).select(
        "req_id", "rank", "mid", "source", "score", "name", "genres", "avg"
    )


def serve_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every read request at once: (req_id, route, rank, mid, value, label) rows.

    value is the route's number (score, average, count or time) and label its
    text (movie name, tag or chart bin). Requests that need a known caller and
    have none get no rows, as do unknown movies.
    """
    from pyspark.sql import Window

    from reelrank.plans import search as search_plans

    def shaped(df, route, rank, mid, value, label):
        return df.select(
            "req_id", (F.lit(route) if isinstance(route, str) else route).alias("route"), rank.cast("int").alias("rank"),
            mid.cast("bigint").alias("mid"), value.cast("double").alias("value"), label.cast("string").alias("label"),
        )

    s = SiteData(spark, data_dir)
    movies = s.movies.select("mid", "name")
    info = lookup_movies(spark, data_dir, s)
    stat = stat_route(spark, data_dir, s).withColumn(
        "rank", F.row_number().over(Window.partitionBy("req_id").orderBy("bin"))
    )
    tags = lookup_tags(spark, data_dir, s, numbered=True)
    mine = rated_movies(spark, data_dir, s).withColumn(
        "rank", F.row_number().over(Window.partitionBy("req_id").orderBy("mid"))
    )
    routes_of = s.requests().select("req_id", "route")
    parts = [
        shaped(info, "info", F.lit(1), F.col("mid"), F.col("avg"), F.col("name")),
        shaped(stat, "stat", F.col("rank"), F.lit(None), F.col("count"), F.col("bin")),
        shaped(tags, F.col("route"), F.col("rank"), F.col("mid"), F.col("timestamp"), F.col("tag")),
        shaped(mine, "myrate", F.col("rank"), F.col("mid"), F.col("score"), F.col("name")),
        shaped(same_route(spark, data_dir, s).join(movies, "mid", "left"), "same",
               F.col("rank"), F.col("mid"), F.col("score"), F.col("name")),
        shaped(search_plans.search_movies(spark, data_dir, site=s).join(movies, "mid", "left"), "search",
               F.col("rank"), F.col("mid"), F.col("score"), F.col("name")),
        shaped(search_plans.fuzzy_genre_search(spark, data_dir, site=s).join(movies, "mid", "left"), "genres",
               F.col("rank"), F.col("mid"), F.col("score"), F.col("name")),
        shaped(home_lists_route(spark, data_dir, s).join(routes_of, "req_id"), F.col("route"), F.col("rank"), F.col("mid"),
               F.col("avg"), F.col("name")),
        shaped(wish_route(spark, data_dir, s), "wish", F.col("rank"), F.col("mid"), F.col("avg"), F.col("name")),
        shaped(guess_route(spark, data_dir, s), "guess", F.col("rank"), F.col("mid"), F.col("score"), F.col("name")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Reference SQL fragments (DuckDB dialect) shared by the queries' reference SQL.

Each query module states what it computes a second time as SQL over the raw
tables; the tests run that SQL in DuckDB and compare it with the Spark result.
"""

# Unicode white space, as a regular-expression class, for trimming.
WS = r"[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]"

ACCEPTED_RATINGS = """
accepted AS (
  SELECT uid, mid, score,
         CASE WHEN "timestamp" >= 100000000000 THEN "timestamp" // 1000 ELSE "timestamp" END AS "timestamp"
  FROM ratings
  WHERE uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND "timestamp" IS NOT NULL
    AND score IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
)"""

LATEST_RATINGS = ACCEPTED_RATINGS + """,
latest AS (
  SELECT uid, mid, arg_max(score, ("timestamp", score)) AS score, max("timestamp") AS "timestamp"
  FROM accepted GROUP BY uid, mid
)"""

CLEAN_MOVIES = f"""
clean_movies AS (
  SELECT mid,
    {", ".join(f"coalesce(regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g'), '') AS {c}"
              for c in ("name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "directors"))}
  FROM movies WHERE mid IS NOT NULL
)"""

CLEAN_TAGS = f"""
clean_tags AS (
  SELECT uid, mid, regexp_replace(tag, '^{WS}+|{WS}+$', '', 'g') AS tag,
         CASE WHEN "timestamp" >= 100000000000 THEN "timestamp" // 1000 ELSE "timestamp" END AS "timestamp"
  FROM tags
  WHERE uid IS NOT NULL AND mid IS NOT NULL AND tag IS NOT NULL AND "timestamp" IS NOT NULL
    AND regexp_replace(tag, '^{WS}+|{WS}+$', '', 'g') <> ''
)"""

CLEAN_USERS = f"""
clean_users AS (
  SELECT uid, username, "first",
    list_filter(list_transform(string_split(coalesce(genres, ''), '|'),
                               lambda p: regexp_replace(p, '^{WS}+|{WS}+$', '', 'g')), lambda p: p <> '') AS pref_genres,
    CASE WHEN "timestamp" >= 100000000000 THEN "timestamp" // 1000 ELSE "timestamp" END AS "timestamp"
  FROM users WHERE uid IS NOT NULL
)"""

AVERAGES = """
averages AS (SELECT mid, avg(score) AS avg FROM accepted GROUP BY mid)"""

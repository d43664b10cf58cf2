"""Whole queries and jobs: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` is a folder holding one Parquet table per name (movies, users,
ratings, tags, rating_log, signups, pref_updates, api_requests,
movie_factors, user_factors). Jobs that publish tables write them under
`reelrank.sources.tables.output_root(spark)`.
"""

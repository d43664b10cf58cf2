"""Cleaned inputs shared by the plans; every function is a lazy scan plus projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources import ingest
from reelrank.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_movies(raw(spark, data_dir, "movies"))


def accepted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_ratings(raw(spark, data_dir, "ratings"))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.latest_ratings(accepted_ratings(spark, data_dir))


def tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_tags(raw(spark, data_dir, "tags"))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_users(raw(spark, data_dir, "users"))


def requests(spark: SparkSession, data_dir: str, *routes: str) -> DataFrame:
    df = raw(spark, data_dir, "api_requests")
    if routes:
        df = df.where(df.route.isin(*routes))
    return df


def movie_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "movie_factors")


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "user_factors")

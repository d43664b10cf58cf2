"""Ingest jobs: typed reads, cleaning with quarantine, published tables and search documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog
from reelrank.plans import inputs
from reelrank.plans.sql_common import ACCEPTED_RATINGS, CLEAN_MOVIES, CLEAN_TAGS, CLEAN_USERS
from reelrank.sources import ingest
from reelrank.sources.tables import export_table, publish, table_path, write_table


def publish_by_status(by_status: DataFrame, path: str) -> DataFrame:
    """Write every input row once, in folders by `reason`; return the accepted rows.

    One scan feeds both outputs: `<path>/reason=accepted` is the cleaned table
    (its files hold exactly the cleaned columns) and the other `reason=` folders
    are the quarantine, read together as `<path>` filtered on `reason`.
    """
    write_table(by_status, path, ["reason"])
    # Read through the parent with the known schema: an input may have no accepted row, and so no such folder.
    written = by_status.sparkSession.read.schema(by_status.schema).parquet(path)
    return written.where(F.col("reason") == ingest.ACCEPTED).select([c for c in by_status.columns if c != "reason"])


def ingest_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish cleaned movies; rows without a mid go to the quarantine."""
    out = out_dir or table_path(spark, "ingest")
    return publish_by_status(ingest.movies_by_status(inputs.raw(spark, data_dir, "movies")), f"{out}/movies")


INGEST_MOVIES_SQL = f"WITH {CLEAN_MOVIES} SELECT * FROM clean_movies"


def ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish accepted ratings (seconds, half stars); the rest go to the quarantine with a reason."""
    out = out_dir or table_path(spark, "ingest")
    return publish_by_status(ingest.ratings_by_status(inputs.raw(spark, data_dir, "ratings")), f"{out}/ratings")


INGEST_RATINGS_SQL = f"WITH {ACCEPTED_RATINGS} SELECT * FROM accepted"


def ingest_tags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish accepted tags (trimmed, seconds); the rest go to the quarantine with a reason."""
    out = out_dir or table_path(spark, "ingest")
    return publish_by_status(ingest.tags_by_status(inputs.raw(spark, data_dir, "tags")), f"{out}/tags")


INGEST_TAGS_SQL = f"WITH {CLEAN_TAGS} SELECT * FROM clean_tags"


def ingest_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish users with their preference list and without passwords."""
    out = out_dir or table_path(spark, "ingest")
    return publish_by_status(ingest.users_by_status(inputs.raw(spark, data_dir, "users")), f"{out}/users")


INGEST_USERS_SQL = f"WITH {CLEAN_USERS} SELECT * FROM clean_users"


def tags_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tagged movie's distinct tags as one sorted, pipe-joined string."""
    return catalog.tags_by_movie(inputs.tags(spark, data_dir))


TAGS_BY_MOVIE_SQL = f"""WITH {CLEAN_TAGS}
SELECT mid, array_to_string(list_sort(list(DISTINCT tag)), '|') AS tags FROM clean_tags GROUP BY mid"""


def data_loader_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load and publish the four clean tables, then publish the searchable movie documents.

    Every output is overwritten whole, so a rerun on the same input gives the
    same tables. The documents are built from the published tables, not from
    the raw scans again.
    """
    out = out_dir or table_path(spark, "loader")
    movies = ingest_movies(spark, data_dir, out)
    ingest_ratings(spark, data_dir, out)
    tags = ingest_tags(spark, data_dir, out)
    ingest_users(spark, data_dir, out)
    docs = catalog.movies_with_tags(movies, catalog.tags_by_movie(tags))
    publish(docs, f"{out}/search_documents")
    return spark.read.parquet(f"{out}/search_documents").select("mid", "name", "genres", "tags")


DATA_LOADER_JOB_SQL = f"""WITH {CLEAN_MOVIES}, {CLEAN_TAGS[1:]},
t AS (SELECT mid, array_to_string(list_sort(list(DISTINCT tag)), '|') AS tags FROM clean_tags GROUP BY mid)
SELECT m.mid, m.name, m.genres, t.tags FROM clean_movies m LEFT JOIN t ON t.mid = m.mid"""


def export_documents(spark: SparkSession, data_dir: str, fmt: str = "json", out_dir: str | None = None) -> DataFrame:
    """Write the searchable movie documents as JSON lines, CSV, Parquet or ORC for another store; returns them read back."""
    documents = catalog.movies_with_tags(inputs.movies(spark, data_dir), catalog.tags_by_movie(inputs.tags(spark, data_dir)))
    return export_table(documents, f"{out_dir or table_path(spark, 'exports')}/documents_{fmt}", fmt)


EXPORT_DOCUMENTS_SQL = f"""WITH {CLEAN_MOVIES}, {CLEAN_TAGS[1:]},
t AS (SELECT mid, array_to_string(list_sort(list(DISTINCT tag)), '|') AS tags FROM clean_tags GROUP BY mid)
SELECT m.*, t.tags FROM clean_movies m LEFT JOIN t ON t.mid = m.mid"""

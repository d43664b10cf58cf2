"""Readers and writers of the site's original delimited text files.

Movies use '^' between ten fields; ratings, tags and users use ','. None of
the files has a header or quoting. Lines that do not fit the declared schema
are returned separately instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.sources import schemas

CORRUPT = "_corrupt_record"


def _read(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> tuple[DataFrame, DataFrame]:
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    options = {
        "sep": sep, "quote": "", "escape": "", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000", "emptyValue": "",
    }
    # Lines are parsed whole as an expression: a CSV scan would skip the fields that a query does not read.
    lines = spark.read.text(path).where("trim(value) <> ''")
    df = lines.select(F.from_csv("value", with_corrupt.simpleString(), options).alias("row")).select("row.*")
    good = df.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = df.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"), F.lit("unparsable").alias("reason"))
    return good, bad


def read_movies_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(movies, rejected lines) from '^'-separated text."""
    return _read(spark, path, schemas.MOVIES, "^")


def read_ratings_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(ratings, rejected lines) from 'uid,mid,score,timestamp' text."""
    return _read(spark, path, schemas.RATINGS, ",")


def read_tags_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(tags, rejected lines) from 'uid,mid,tag,timestamp' text."""
    return _read(spark, path, schemas.TAGS, ",")


def read_users_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(users, rejected lines) from 'uid,username,password,first,genres,timestamp' text."""
    return _read(spark, path, schemas.USERS, ",")


def write_text(df: DataFrame, path: str, sep: str) -> None:
    """Write rows as delimited text without header or quoting (the files' own format)."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)

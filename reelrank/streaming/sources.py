"""Streaming sources of log lines: a folder of Parquet log files, or a Kafka topic."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.realtime import payload_rejects
from reelrank.sources.schemas import RATING_LOG
from reelrank.sources.tables import table_path


# Upper bound of log files per micro-batch, so a backlog is worked off in bounded batches.
DEFAULT_FILES_PER_TRIGGER = 64


def read_log_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream of log rows (seq, logged_at, line) from the Parquet files in `folder` matching `file_glob`.

    New files dropped into the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(RATING_LOG).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def log_source(data_dir: str) -> tuple[str, str]:
    """(paths, file pattern) of the rating log inside a folder of tables.

    The log may be one file, several, or folders of part files, as for batch
    reads; the paths are matched anew for every micro-batch.
    """
    return f"{data_dir.rstrip('/')}/rating_log*.parquet", "*.parquet"


def with_arrival_number(records: DataFrame) -> DataFrame:
    """Adds `seq`, unique over all of a topic's partitions (up to 4096) and increasing within each.

    Offsets count per partition. Producers must key records by user, so that a
    user's events share a partition and keep their order.
    """
    return records.withColumn("seq", F.col("offset") * 4096 + F.col("partition"))


def read_kafka_log_stream(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest"
) -> DataFrame:
    """Stream of log rows from a Kafka topic, numbered by `with_arrival_number`.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return with_arrival_number(raw).select(
        "seq",
        F.col("timestamp").cast("timestamp_ntz").alias("logged_at"),
        F.col("value").cast("string").alias("line"),
    )


def start_rejects(payloads: DataFrame, home: str, trigger: dict):
    """Start the stream that keeps payloads which are not events, with their reason, in `<home>/rejects`."""
    return (payload_rejects(payloads).writeStream.format("parquet").option("path", f"{home}/rejects")
            .option("checkpointLocation", f"{home}/rejects_checkpoint").trigger(**trigger).start())


def stream_home(spark: SparkSession, name: str, source: str) -> str:
    """Folder for one streaming job's checkpoint and tables, stable for a given source and release.

    Restarting the job on the same source resumes from its checkpoint; a new
    release of the library, whose state layout may differ, starts a new one.
    """
    from reelrank import __version__

    key = hashlib.sha1(f"{__version__}|{source}".encode("utf-8")).hexdigest()[:16]
    return table_path(spark, "streams", name, key)

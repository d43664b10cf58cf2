"""Continuous filter that forwards the rating payload of every marker line to the rating topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.realtime import extract_payloads
from reelrank.streaming.sources import log_source, read_log_stream, stream_home


def start_log_filter(lines: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the filter: marker lines -> (seq, payload) appended to Parquet files.

    The file sink and the checkpoint together make each line's payload land
    exactly once, also across restarts.
    """
    writer = (
        extract_payloads(lines)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def log_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the filter over the log folder's rating_log until caught up; return every forwarded payload."""
    folder, pattern = log_source(data_dir)
    home = stream_home(spark, "log_filter", folder)
    query = start_log_filter(read_log_stream(spark, folder, pattern), f"{home}/payloads", f"{home}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{home}/payloads").select("seq", "payload")

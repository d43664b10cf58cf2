"""As-of join: each row of one table with the latest row of another one at or before its time."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
              tie: str, values: Sequence[str], span: int) -> DataFrame:
    """`left` with `values` of the latest `right` row of the same keys whose time is not later.

    Times are whole numbers in one unit; among equal times the largest `tie` wins.
    All rows of `left` stay, with null values where nothing came before; so do rows
    with a null key or time.

    Time is cut into spans of length `span`. Within a span, the rows of both tables are
    sorted together and each takes the last value before it, so no pairs are formed. Where a
    span holds nothing earlier, the last value of the spans before it is taken. A key
    with very many rows is thus spread over its spans.
    """
    keys = list(keys)
    at = lambda time: F.call_function("div", F.col(time), F.lit(span)) - F.when(F.col(time) < 0, 1).otherwise(0)
    found = F.struct(F.col(right_time).alias("time"), F.col(tie).alias("tie"), *values)
    whole = lambda time: functools.reduce(Column.__and__, [F.col(c).isNotNull() for c in [*keys, time]])
    unmatched = left.where(~whole(left_time)).select("*", *[F.lit(None).cast(right.schema[v].dataType).alias(v) for v in values])
    points = right.where(whole(right_time)).select(
        *keys, at(right_time).alias("_span"), F.col(right_time).alias("_time"), F.lit(0).alias("_side"),
        F.col(tie).alias("_tie"), found.alias("_found"), F.lit(None).cast(left.schema).alias("_row"))
    asked = left.where(whole(left_time)).select(
        *keys, at(left_time).alias("_span"), F.col(left_time).alias("_time"), F.lit(1).alias("_side"),
        F.lit(None).cast(right.schema[tie].dataType).alias("_tie"), F.lit(None).cast(points.schema["_found"].dataType).alias("_found"),
        F.struct(*left.columns).alias("_row"))
    before = Window.partitionBy(*keys, "_span").orderBy("_time", "_side", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    own = points.union(asked).withColumn("_found", F.last("_found", ignorenulls=True).over(before)).where("_side = 1")

    ends = points.groupBy(*keys, "_span").agg(F.max_by("_found", F.struct("_time", "_tie")).alias("_found"))
    return _carry(own, ends, keys).select(
        *[F.col("_row").getField(c).alias(c) for c in left.columns], *[F.col("_found").getField(v).alias(v) for v in values]).union(unmatched)


def _carry(own: DataFrame, ends: DataFrame, keys: list[str]) -> DataFrame:
    """Fill missing values from the latest earlier span of the key."""
    spans = own.where("_found is null").select(*keys, "_span").distinct().withColumn("_found", F.lit(None).cast(ends.schema["_found"].dataType))
    # A span's own right rows come after what it asks, as they lie later than its rows without a value.
    both = ends.withColumn("_asks", F.lit(False)).unionByName(spans.withColumn("_asks", F.lit(True)))
    order = Window.partitionBy(*keys).orderBy("_span", F.desc("_asks")).rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumn("_found", F.last("_found", ignorenulls=True).over(order)).where("_asks")
    carried = carried.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_span").alias("_s"), F.col("_found").alias("_before"))
    same: Column = F.col("_span") == F.col("_s")
    for i, k in enumerate(keys):
        same = same & (F.col(k) == F.col(f"_k{i}"))
    return own.join(carried, same & F.col("_found").isNull(), "left").withColumn("_found", F.coalesce("_found", "_before"))

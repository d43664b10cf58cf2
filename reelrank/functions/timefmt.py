"""Time expressions: epoch normalisation and calendar months in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.constants import MILLIS_THRESHOLD


def epoch_seconds(col: Column | str) -> Column:
    """Epoch seconds from a value that may be seconds or milliseconds."""
    c = F.col(col) if isinstance(col, str) else col
    whole = c.cast("bigint")  # division as doubles would round large values
    return F.when(whole >= F.lit(MILLIS_THRESHOLD), F.call_function("div", whole, F.lit(1000))).otherwise(whole)


def utc_yearmonth(seconds: Column | str) -> Column:
    """year * 100 + month of an epoch second read in UTC, independent of the session zone; null beyond Spark's dates."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    day = F.date_from_unix_date(F.floor(c / F.lit(86400)).try_cast("int"))
    return (F.year(day) * 100 + F.month(day)).cast("int")


def wall_clock_seconds(col: Column | str) -> Column:
    """Whole epoch seconds of a timestamp without zone that holds UTC wall-clock time."""
    c = F.col(col) if isinstance(col, str) else col
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, c.cast("timestamp_ntz")).cast("bigint")

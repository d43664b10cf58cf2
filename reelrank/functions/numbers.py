"""Number formatting and strict parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?$"


def is_long(text: Column) -> Column:
    """Optional '-' then ASCII digits, within the 64-bit range."""
    return text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def is_decimal(text: Column) -> Column:
    """ASCII digits, optionally '.' and more digits."""
    return text.rlike(DECIMAL_PATTERN)


def plain_double(col: Column) -> Column:
    """A double as a plain decimal with at least one digit after the point (4 -> '4.0').

    Spark renders doubles like Java's Double.toString, which switches to
    scientific notation outside [1e-3, 1e7); such values are rewritten by
    moving the point, so the text always parses back to the same double.
    """
    s = col.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    digits = F.concat(F.regexp_extract(s, sci, 2), F.regexp_replace(F.regexp_extract(s, sci, 3), "0+$", ""))
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    n = F.length(digits)
    positive = F.when(
        n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))
    ).otherwise(F.concat(F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2)))
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    rewritten = F.concat(sign, F.when(exp >= 0, positive).otherwise(negative))
    return F.when(s.rlike(sci), rewritten).otherwise(s)

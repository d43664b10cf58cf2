"""String expressions: white-space trimming, tokenising, Java string hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four ASCII separators that str.strip also removes.
WHITE_SPACE = r"[\p{IsWhite_Space}\u001c-\u001f]"

# A token is a maximal run of Unicode letters and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (Spark's trim only strips spaces)."""
    return F.regexp_replace(_col(col), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def clean_text(col: Column | str) -> Column:
    """Trimmed text, with null turned into the empty string."""
    return F.coalesce(strip_ws(col), F.lit(""))


def tokens(col: Column | str) -> Column:
    """Lower-cased maximal runs of letters and digits, in order, repeats kept."""
    found = F.regexp_extract_all(F.coalesce(_col(col), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(t))


def split_trimmed(col: Column | str, sep: str) -> Column:
    """Split on a literal separator, trim every piece, drop empty pieces; null gives []."""
    pattern = "\\Q" + sep + "\\E"
    pieces = F.split(F.coalesce(_col(col), F.lit("")), pattern, -1)
    return F.filter(F.transform(pieces, lambda p: strip_ws(p)), lambda p: p != F.lit(""))


def split_words(col: Column | str) -> Column:
    """Split on runs of white space, dropping empty pieces."""
    pieces = F.split(F.coalesce(_col(col), F.lit("")), f"{WHITE_SPACE}+", -1)
    return F.filter(pieces, lambda p: p != F.lit(""))


def java_string_hash(col: Column | str) -> Column:
    """32-bit signed h = 31 * h + c over the UTF-16 code units of a string.

    The hex form of the UTF-16BE encoding has four digits per code unit; the
    fold keeps h below 2**32 and the result is made signed at the end.
    """
    hexed = F.hex(F.encode(_col(col), "UTF-16BE"))
    units = F.sequence(F.lit(0), (F.length(hexed) / 4).cast("int") - 1)
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, i: F.pmod(
            h * 31 + F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("bigint"),
            F.lit(1 << 32),
        ),
    )
    unsigned = F.when(F.length(hexed) == 0, F.lit(0).cast("bigint")).otherwise(folded)
    return F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col

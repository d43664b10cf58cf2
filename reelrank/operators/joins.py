"""Join helpers that broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count sent whole to every task; larger sides take the shuffle path.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when `df` has at most `max_rows` rows (reads at most max_rows + 1 of them)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`df` marked for broadcast when its row count is within `max_rows`, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def anti_join_large(small: DataFrame, large: DataFrame, keys: Sequence[str],
                    max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of `small` whose key does not occur in `large`, without shuffling `large` when possible.

    When the keys of `small` fit a broadcast, `large` is streamed once
    through a broadcast semi join to find the keys it holds, and the anti
    join runs between two small tables. Otherwise both sides shuffle.
    """
    keys = list(keys)
    probe = small.select(*keys).distinct().checkpoint(eager=True)
    if probe.count() > max_rows:
        return small.join(large.select(*keys), keys, "left_anti")
    present = large.select(*keys).join(F.broadcast(probe), keys, "left_semi")
    return small.join(present, keys, "left_anti")

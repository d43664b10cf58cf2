"""Ordering helpers: per-key top-k, global top-n, numbering of all rows, and nested list export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.tables import materialize

SCORE_DIGITS = 9


def by_score(col: str = "score") -> Column:
    """Descending order on a computed score rounded to 9 places.

    Scores that are equal in exact arithmetic can differ in the last bits
    depending on summation order; rounding first makes such ties fall to the
    id tie-breaker instead of to floating-point noise.
    """
    return F.desc(F.round(F.col(col), SCORE_DIGITS))


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Number each key's rows 1.. in `order` and keep the first `k` (all when k is None).

    A `row_number() <= k` filter lets Spark insert a partial per-partition limit
    before the shuffle (WindowGroupLimit), so a hot key ships at most k rows
    from every map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(k))
    return ranked


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Global first `n` rows in `order`, numbered 1..n.

    The sort-and-limit runs as a per-partition top-n followed by a merge of at
    most n rows per partition; only the n survivors are numbered.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def number_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """All rows numbered 1.. in `order`, without one task having to see them all.

    Sorted rows lie in consecutive ranges, one a task. A row's number is its place
    in its range plus the sizes of the ranges before; only these sizes meet in one task.
    """
    # Saved, so that sizes and places come from the same ranges.
    placed = materialize(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (placed.join(F.broadcast(before), "_range").withColumn(rank_col, number.cast("int"))
            .drop("_range", "_place", "_before"))


def nest_recs(recs: DataFrame, key: str = "uid") -> DataFrame:
    """Ranked rows (key, rank, mid, score) to one array of (mid, score) per key, in rank order."""
    return recs.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "mid", "score"))),
            lambda s: F.struct(s["mid"].alias("mid"), s["score"].alias("score")),
        ).alias("recs")
    )


def unnest_recs(nested: DataFrame, key: str = "uid") -> DataFrame:
    """Inverse of nest_recs: one row per list entry with its 1-based rank."""
    return nested.select(key, F.posexplode("recs").alias("pos", "r")).select(
        key, (F.col("pos") + 1).cast("int").alias("rank"), "r.mid", "r.score"
    )

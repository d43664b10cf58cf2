"""Sharding by extendible hashing.

Every row has an address of 64 bits. A directory maps address prefixes to
shards; it starts as one shard, and only shards over the byte limit are split on
one more bit, until all of them fit. Sizes are summed per prefix, eight bits at a
time, so the directory is computed from counts and never from the rows of a
shard in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.sources.tables import materialize

_STEP = 8


def _prefix(bits: Column, width: int | Column) -> Column:
    """The first `width` of the 64 bits, as a string of 0 and 1."""
    return F.substring(bits, F.lit(1), width if isinstance(width, Column) else F.lit(width))


def shard_documents(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A shard for every row so that each shard's texts take at most `max_bytes` bytes.

    Returns one row per input row: `id`, `n_bytes`, `shard` (its address
    prefix, empty if one shard holds everything), `depth` (bits used) and
    `shard_bytes`. A single text over the limit has a shard of its own, which
    is the only kind of shard that exceeds it.

    The first 32 bits depend on id and text only, so the same documents go to
    the same places in every run. The rest depends on the row's position and
    splits large numbers of identical rows. Null ids and texts are hashed like
    any value; a null text has no bytes.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       F.xxhash64(id_col, text_col).alias("own"), F.xxhash64(F.monotonically_increasing_id()).alias("place"))
    half = [F.lpad(F.conv(F.substring(F.lpad(F.hex(c), 16, "0"), 1, 8), 16, 2), 32, "0") for c in ("own", "place")]
    waiting = materialize(rows.select("id", "n_bytes", F.concat(*half).alias("address")))
    placed = []
    for depth in range(0, 64, _STEP):
        deepest = depth + _STEP
        cells = waiting.groupBy(_prefix(F.col("address"), deepest).alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        levels = materialize(cells).withColumn("depth", F.explode(F.sequence(F.lit(depth + 1 if depth else 0), F.lit(deepest)))).withColumn(
            "shard", _prefix(F.col("cell"), F.col("depth")))
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1)
        if deepest == 64:
            fits = F.lit(True)
        shards = levels.groupBy("depth", "shard").agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows")).where(fits)
        directory = levels.join(shards, ["depth", "shard"]).groupBy("cell").agg(
            F.min(F.struct("depth", "shard", "shard_bytes")).alias("home"))
        found = materialize(waiting.withColumn("cell", _prefix(F.col("address"), deepest)).join(directory, "cell", "left"))
        placed.append(found.where("home is not null").select("id", "n_bytes", "home.shard", "home.depth", "home.shard_bytes"))
        waiting = found.where("home is null").select("id", "n_bytes", "address")
        if waiting.isEmpty():
            break
    return reduce(DataFrame.union, placed)

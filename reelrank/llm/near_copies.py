"""Near-duplicate documents: bottom-k sketches, inverted lists and exact Jaccard.

1. Every text becomes its set of word shingles; the `size` smallest hashes of
   the set are its sketch, one hash function for all. Texts with equal sets
   form one class from here on, so thousands of copies cost one row.
2. Two sets with a Jaccard similarity of 0.75 share at least half of their
   sketches (all but about 3 in 100,000 such pairs at size 48). If each sketch
   is ordered by how rare its values are in the corpus, such a pair must share
   a value within the first half. Only those values are indexed, so passages
   that many otherwise different documents quote do not link them.
3. The documents on one inverted list meet in the group of the list's most
   typical member. Large groups are cut into blocks, and each pair of blocks is
   one task's work, so no group has to fit one task.
4. In a group, the union of two sketches estimates their similarity; pairs that
   pass are confirmed on full sets. A group returns links that connect what
   belongs together, not all pairs, and the links' connected components are the
   groups of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.shingles import jaccard_at_least, shingle_set
from reelrank.sources.tables import materialize

_NONE = np.iinfo(np.int64).max  # fills sketches of texts with few shingles


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int, size: int) -> DataFrame:
    """Per row: `id`, number of distinct shingles, a 128-bit key of the set, and its sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([s[:size] for s in sets], pa.list_(pa.int64())),
            ], ["id", "n", "key", "sketch"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(sketch, "id long, n long, key binary, sketch array<long>")


def _groups(classes: DataFrame) -> DataFrame:
    """(`leader`, `id`): classes that share a rare enough sketch value with the leader of its list."""
    values = classes.select("id", F.size("sketch").alias("m"), F.explode("sketch").alias("value"))
    # Saved before the join, so that the join may split a value that many sketches hold.
    shared = materialize(values.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1"))
    # A value of a single document cannot link it, but takes a place among its rarest values.
    indexed = (
        values.join(shared, "value")
        .groupBy("id").agg(F.first("m").alias("m"), F.array_sort(F.collect_list(F.struct("docs", "value"))).alias("hits"))
        .withColumn("typical", F.aggregate("hits", F.lit(0).cast("long"), lambda s, x: s + x.docs))
        .withColumn("room", F.size("hits") - F.ceil(F.col("m") / 2).cast("int") + 1)
        .where("room > 0")
        .select("id", "typical", F.explode(F.slice("hits", F.lit(1), F.col("room"))).alias("hit"))
        .select("id", "typical", F.col("hit.value").alias("value"))
    )
    indexed = materialize(indexed)
    leaders = indexed.groupBy("value").agg(
        F.max(F.struct("typical", (-F.col("id")).alias("minus"))).alias("top"), F.count("*").alias("c")).where("c > 1")
    return indexed.join(leaders, "value").select((-F.col("top.minus")).alias("leader"), "id").distinct()


def _estimates(one: np.ndarray, others: np.ndarray, size: int) -> np.ndarray:
    """Jaccard similarity of one sketch with each of the others, from the bottom `size` values of each union."""
    both = np.sort(np.concatenate((np.broadcast_to(one, others.shape), others), axis=1), axis=1)
    twice = np.zeros(both.shape, bool)
    twice[:, 1:] = both[:, 1:] == both[:, :-1]
    rank = np.cumsum(~twice, axis=1)
    real = (both != _NONE) & (rank <= size)
    return (twice & real).sum(axis=1) / np.maximum((~twice & real).sum(axis=1), 1)


def _linker(width: int, size: int, percent: int):
    least = percent / 100 - 0.25  # four standard errors of the estimate at size 48

    def link(group: pd.DataFrame) -> pd.DataFrame:
        """Links that connect the near copies of two blocks (or within one, when both are the same)."""
        group = group.sort_values(["first", "id"], ascending=[False, True])
        sets = [shingle_set(t, width) for t in group.text]
        ids, side = group.id.to_numpy(), group.block.to_numpy()
        within = bool(group.i.iloc[0] == group.j.iloc[0])
        low = np.full((len(sets), size), _NONE)
        for row, s in zip(low, sets):
            row[:min(size, len(s))] = s[:size]
        part = np.arange(len(sets))  # groups known to be connected so far
        links = []
        for k in range(len(sets)):
            open_ = k + 1 + np.flatnonzero((part[k + 1:] != part[k]) & (within | (side[k + 1:] != side[k])))
            if not len(open_):
                continue
            for o in open_[_estimates(low[k], low[open_], size) >= least]:
                if part[o] != part[k] and jaccard_at_least(sets[k], sets[o], percent):
                    links.append((ids[k], ids[o]))
                    part[part == part[o]] = part[k]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return link


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                percent: int = 75, size: int = 48, block: int = 500) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of `percent` / 100 or more.

    Returns one row per input row: `id`, `n_shingles`, `component` (smallest
    id reachable over links, the own id included) and `kept` (the document is
    that smallest one).

    Null and empty texts have no shingles and link with nothing. Rows with a
    null id link with nothing and are kept, with a null component. Repeated
    rows get the same answer each; rows that share an id but not a text get
    the component of their own text. Other columns are ignored.
    """
    rows = materialize(sketches(docs, id_col, text_col, width, size))
    usable = rows.where("n > 0 and id is not null")
    # One row per distinct set, under its smallest id; saved, so that the join may split a set with many copies.
    reps = materialize(usable.groupBy("key").agg(F.min("id").alias("rep")))
    members = materialize(usable.select("key", "id").join(reps, "key").select("key", "id", "rep"))
    classes = rows.where("n > 0").join(members.where("id = rep").select("key", "id").distinct(), ["key", "id"])
    classes = materialize(classes.select("id", "sketch").distinct())

    groups = materialize(_groups(classes))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = groups.groupBy("leader").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = (
        groups.join(blocks, "leader")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .groupBy("id").agg(F.collect_list(F.struct("leader", "block", "blocks")).alias("places"))
    )
    sent = (
        texts.join(dealt, "id").select("id", "text", F.explode("places").alias("p"))
        .select("id", "text", "p.*", F.explode(F.sequence(F.lit(0), F.col("p.blocks") - 1)).alias("other"))
        .select("id", "text", "leader", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                (F.col("id") == F.col("leader")).alias("first"))
    )
    links = sent.groupBy("leader", "i", "j").applyInPandas(_linker(width, size, percent), "a long, b long")
    joined = connected_components(links)
    found = members.join(joined.withColumnRenamed("node", "rep"), "rep", "left").select(
        "key", "id", F.coalesce("component", "rep").alias("component")).distinct()
    return (
        rows.join(found, ["key", "id"], "left")
        .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True)))
    )

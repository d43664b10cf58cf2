"""Near-duplicate vectors: sign hashes in several tables, exact cosine, connected components.

A vector's sign hash in a table says on which side of that table's random planes
it lies; vectors at a small angle share all signs of a table with known chance.
The number of planes grows with the logarithm of the largest label, so buckets
keep their size, and the number of tables follows from the chance of a miss.
Buckets over `block` vectors are compared block by block in separate tasks. A
pair is counted in the first table that it shares, so each link counts once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.sources.tables import materialize


def table_plan(largest: int, cosine: float, missed: float) -> tuple[int, int]:
    """(planes, tables): buckets of about 64 vectors, and at most `missed` of the pairs at the threshold lost."""
    planes = min(48, max(4, math.ceil(math.log2(max(largest, 1) / 64 + 1))))
    agree = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log(1 - agree))


def _signs(planes: int, tables: int, seed: int):
    @F.arrow_udf("array<long>")
    def signs(vectors: pa.Array) -> pa.Array:
        rows = [np.asarray(v, np.float64) for v in vectors.to_pylist()]
        out = np.zeros((len(rows), tables), np.int64)
        sizes = np.array([len(r) for r in rows])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            directions = np.random.default_rng(seed + int(size)).standard_normal((int(size), tables * planes))
            side = (np.stack([rows[k] for k in at]) @ directions > 0).reshape(len(at), tables, planes)
            out[at] = side @ (1 << np.arange(planes))
        return pa.array(list(out), pa.list_(pa.int64()))

    return signs


def _counter(cosine: float):
    def count(group: pd.DataFrame) -> pd.DataFrame:
        """Per vector: the linked vectors of its bucket, and one vector of its connected group."""
        out = []
        crossed = bool(group.i.iloc[0] != group.j.iloc[0])
        for _, bucket in group.groupby("bucket", sort=False):
            if len(bucket) < 2:
                continue
            x = np.stack(bucket.vector.to_numpy()).astype(np.float64)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
            near = np.triu(x @ x.T >= cosine, 1)
            if crossed:
                side = bucket.block.to_numpy()
                near &= side[:, None] != side
            a, b = np.nonzero(near)
            if not len(a):
                continue
            signs, table = np.stack(bucket.signs.to_numpy()), int(bucket.table.iloc[0])
            first = ~(signs[a, :table] == signs[b, :table]).any(axis=1)
            a, b = a[first], b[first]
            ids, copies = bucket.id.to_numpy(), bucket.copies.to_numpy()
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            part = np.arange(len(ids))
            while True:  # smallest index reachable, by repeated minimum over links
                low = np.minimum(part[a], part[b])
                new = part.copy()
                np.minimum.at(new, a, low)
                np.minimum.at(new, b, low)
                new = new[new]
                if (new == part).all():
                    break
                part = new
            some = links > 0
            out.append(pd.DataFrame({"id": ids[some], "links": links[some].astype(np.int64), "other": ids[part[some]]}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "links": [], "other": []}, dtype="int64")

    return count


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = 0.93, missed: float = 0.001, block: int = 1000, seed: int = 7) -> DataFrame:
    """Links between vectors of one label with a cosine of at least `cosine`, and the groups they form.

    Returns one row per input row: `id`, `n_links` (other vectors linked
    directly), `component` (smallest id reachable, itself included) and `kept`.
    No pair under the threshold is ever linked; of pairs right at it, at most
    the share `missed` is lost, and far fewer above it.

    Equal vectors are compared once and counted as often as they occur.
    Vectors that are null, zero, or hold a null or non-finite value, and rows
    with a null label, link with nothing; so do vectors of different length.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows = materialize(rows.withColumn("vector", F.when(sound, F.col("vector"))))
    usable = rows.where("vector is not null")
    classes = materialize(usable.groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies")))
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    planes, tables = table_plan(largest, cosine, missed)

    hashed = materialize(classes.select("label", F.col("rep").alias("id"), "copies", "vector",
                                        _signs(planes, tables, seed)("vector").alias("signs")))
    placed = hashed.select("*", F.posexplode("signs").alias("table", "sign")).withColumn(
        "bucket", F.xxhash64("label", F.size("vector"), "table", "sign")).drop("label", "sign")
    large = placed.groupBy("bucket").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    # Small buckets share tasks' groups; each pair of blocks of a large bucket is a group of its own.
    groups = classes.count() * tables // block + 16
    dealt = (
        placed.join(large, "bucket", "left")
        .withColumn("shared", F.when(F.col("blocks").isNull(), F.pmod("bucket", F.lit(groups))).otherwise(F.col("bucket")))
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
        .drop("other", "blocks")
    )
    found = materialize(dealt.groupBy("shared", "i", "j").applyInPandas(_counter(cosine), "id long, links long, other long"))
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.join(links, F.col("rep") == F.col("id"), "left").drop("id")
             .join(joined, F.col("rep") == F.col("node"), "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component")))
    return (rows.join(known, ["label", "vector"], "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True))))

"""All-pairs vector scoring by block pairs.

Exact all-pairs work is quadratic, so it is cut into blocks: every vector is
hashed into one of B blocks of bounded size, each pair of blocks becomes one
group of a cogrouped `applyInPandas`, and that group is scored with one
matrix product in NumPy. No vector set is ever collected to the driver or
into a single task; a block holds about `block_rows` vectors whatever the
input size, and the number of block pairs grows with the data so the work
spreads over the cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot
from reelrank.operators.retrieval import Catalogue

DEFAULT_BLOCK_ROWS = 1024


def block_count(n_rows: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> int:
    return max(1, math.ceil(n_rows / block_rows))


def _with_block(df: DataFrame, id_col: str, vec_col: str, n_blocks: int) -> DataFrame:
    return df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vec_col).alias("vec"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(n_blocks)).cast("int").alias("block"),
    )


def _matrix(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    ids = pdf["id"].to_numpy(dtype=np.int64)
    if len(pdf) == 0:
        return ids, np.zeros((0, 0))
    return ids, np.stack(pdf["vec"].to_numpy()).astype(np.float64, copy=False)


def nonzero_vectors(df: DataFrame, vec_col: str = "features") -> DataFrame:
    """Rows whose vector exists and has a non-zero length (a zero vector has no cosine)."""
    return df.where(F.col(vec_col).isNotNull() & (dot(vec_col, vec_col) > F.lit(0.0)))


def cosine_pairs(
    vectors: DataFrame,
    id_col: str,
    vec_col: str,
    threshold: float,
    block_rows: int = 4 * DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Ordered pairs (src, dst, score) of different ids whose cosine is strictly above `threshold`.

    Zero and null vectors are left out. Both directions of a pair carry the
    same score, computed once as dot / (|a| * |b|) in double precision.
    """
    clean = nonzero_vectors(vectors, vec_col).select(
        F.lit(0).alias("grp"), F.col(id_col).cast("bigint").alias("id"), F.col(vec_col).cast("array<double>").alias("vec")
    )
    return grouped_cosine_pairs(clean, ["grp"], threshold, block_rows)


def grouped_cosine_pairs(
    rows: DataFrame, group_cols: list[str], threshold: float, block_rows: int = 4 * DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """All-pairs cosine within each group of (group..., id, vec) rows, block against block.

    Each group is cut into ceil(size / block_rows) hashed blocks, so a group
    holding a third of all rows still spreads over many tasks; block pair
    (i, j) with i <= j is one cogrouped group scored with matrix products.
    A vector is copied once per block of its group.
    """
    sizes = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).select(
        *group_cols, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_rows))).cast("int").alias("nb")
    )
    blocked = rows.join(sizes, group_cols).withColumn(
        "block", F.pmod(F.xxhash64(F.col("id")), F.col("nb")).cast("int")
    )
    # Block i goes left of pairs (i, i..nb-1), block j right of pairs (0..j, j);
    # fresh aliases keep the two cogrouped sides apart.
    keep = [F.col(c).alias(c) for c in group_cols] + [F.col("id").alias("id"), F.col("vec").alias("vec")]
    left = blocked.select(
        *keep, F.col("block").alias("lb"), F.explode(F.sequence(F.col("block"), F.col("nb") - 1)).alias("rb")
    )
    right = blocked.select(
        *keep, F.col("block").alias("rb"), F.explode(F.sequence(F.lit(0), F.col("block"))).alias("lb")
    )

    def kernel(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if len(lpdf) == 0 or len(rpdf) == 0:
            return pd.DataFrame({"src": [], "dst": [], "score": []})
        lid, lm = _matrix(lpdf.sort_values("id", kind="stable"))
        rid, rm = _matrix(rpdf.sort_values("id", kind="stable"))
        ln = np.sqrt(np.einsum("ij,ij->i", lm, lm))
        rn = np.sqrt(np.einsum("ij,ij->i", rm, rm))
        same = int(lpdf["lb"].iloc[0]) == int(lpdf["rb"].iloc[0])
        found = []
        for at in range(0, len(lid), DEFAULT_BLOCK_ROWS):
            rows = slice(at, at + DEFAULT_BLOCK_ROWS)
            sims = (lm[rows] @ rm.T) / np.outer(ln[rows], rn)
            li, ri = np.nonzero(sims > threshold)
            keep_pairs = (lid[at + li] != rid[ri]) & ((at + li < ri) | (not same))
            li, ri = li[keep_pairs], ri[keep_pairs]
            found.append((lid[at + li], rid[ri], sims[li, ri]))
        a, b, s = map(np.concatenate, zip(*found))
        return pd.DataFrame({
            "src": np.concatenate([a, b]),
            "dst": np.concatenate([b, a]),
            "score": np.concatenate([s, s]),
        })

    keys = group_cols + ["lb", "rb"]
    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInPandas(kernel, "src bigint, dst bigint, score double")
    )


def simhash_bands(
    vectors: DataFrame, id_col: str, vec_col: str, bands: int, bits: int, seed: int
) -> DataFrame:
    """(band, key, id, vec): each vector's sign pattern against `bits` random hyperplanes per band.

    Vectors at angle t agree on one hyperplane with probability 1 - t / pi,
    so similar vectors tend to share a key in some band. The hyperplanes of
    band j come from a generator seeded with (seed, j), identical in every task.
    """
    def signatures(batches):
        planes = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            ids, m = _matrix(pdf)
            out = []
            for band in range(bands):
                if band not in planes:
                    planes[band] = np.random.default_rng([seed, band]).normal(size=(m.shape[1], bits))
                signs = (m @ planes[band]) > 0
                keys = (signs * (1 << np.arange(bits))).sum(axis=1).astype(np.int64)
                out.append(pd.DataFrame({"band": band, "key": keys, "id": ids, "vec": list(m)}))
            yield pd.concat(out, ignore_index=True)

    base = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vec_col).cast("array<double>").alias("vec"))
    return base.mapInPandas(signatures, "band int, key bigint, id bigint, vec array<double>")


def top_dot_products(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    right_id: str,
    vec_col: str,
    k: int,
    block_rows: int = 128 * DEFAULT_BLOCK_ROWS,
    right_block_rows: int = 128 * DEFAULT_BLOCK_ROWS,
    left_rows: int | None = None,
    right_rows: int | None = None,
) -> DataFrame:
    """For every left vector, its best `k` right vectors by dot product, ties by smaller right id.

    Each block pair emits at most k rows per left id, so the final per-id
    ranking sees (number of right blocks) * k rows per id. Only positive
    products are kept: the best k positives are the positives among the best k.

    Every left vector is copied once per right block and every right vector
    once per left block, so blocks are as large as a task can well hold. `left_rows` and
    `right_rows` may give upper bounds of the row counts (to size blocks
    without counting the inputs).
    """
    n_left = block_count(left.count() if left_rows is None else left_rows, block_rows)
    n_right = block_count(right.count() if right_rows is None else right_rows, right_block_rows)
    lb = _with_block(left, left_id, vec_col, n_left).select(
        "id", "vec", F.col("block").alias("lb"),
        F.explode(F.sequence(F.lit(0), F.lit(n_right - 1))).alias("rb"),
    )
    rb = _with_block(right, right_id, vec_col, n_right).select(
        "id", "vec", F.col("block").alias("rb"),
        F.explode(F.sequence(F.lit(0), F.lit(n_left - 1))).alias("lb"),
    )

    def kernel(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if len(lpdf) == 0 or len(rpdf) == 0:
            return pd.DataFrame({"lid": [], "rid": [], "score": []})
        lid, lm = _matrix(lpdf)
        catalogue = Catalogue(rpdf["id"].to_numpy(np.int64), np.stack(rpdf["vec"].to_numpy()))
        found = []
        for at in range(0, len(lid), DEFAULT_BLOCK_ROWS):
            row, _, rid, score = catalogue.best(lm[at:at + DEFAULT_BLOCK_ROWS], k)
            found.append(pd.DataFrame({"lid": lid[at + row], "rid": rid, "score": score}))
        return pd.concat(found)

    return (
        lb.groupBy("lb", "rb")
        .cogroup(rb.groupBy("lb", "rb"))
        .applyInPandas(kernel, "lid bigint, rid bigint, score double")
    )

"""Exact best inner products of many vectors with a catalogue, without copying the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ranking import SCORE_DIGITS

# Largest catalogue that is sent to every task, in bytes of its vectors.
CATALOGUE_BYTES = 64 << 20
_USERS = 1024  # vectors multiplied at a time
_CHUNK = 4096  # catalogue vectors multiplied at a time


def fits_catalogue(movies: DataFrame, features: str = "features") -> bool:
    """Whether all vectors together stay within `CATALOGUE_BYTES`."""
    width = 4 if dict(movies.dtypes)[features] == "array<float>" else 8
    size = movies.agg(F.sum(F.size(features) * width + 8)).first()[0]
    return (size or 0) <= CATALOGUE_BYTES


def best_products(users: DataFrame, movies: DataFrame, k: int, positive: bool = True, skip: str | None = None) -> DataFrame:
    """The `k` movies with the largest product for every user: `uid`, `rank`, `mid`, `score`, ties by smaller mid.

    Both tables hold vectors of one length in `features`; the movies must pass
    `fits_catalogue`. With `positive`, only products above 0 count. `skip` names a
    column of `users` with ids that are not to be listed.
    """
    rows = movies.select("mid", "features").toPandas()  # bounded, see above
    catalogue = Catalogue(rows.mid.to_numpy(np.int64), np.stack(rows.features.to_list()) if len(rows) else np.empty((0, 1)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), _USERS):
                part = batch.iloc[a:a + _USERS]
                row, rank, mid, score = catalogue.best(np.stack(part.v.to_list()), k, positive, part.skip.to_list())
                yield pd.DataFrame({"uid": part.uid.to_numpy()[row], "rank": rank, "mid": mid, "score": score})

    listed = users.select("uid", F.col("features").cast("array<double>").alias("v"), (F.col(skip) if skip else F.array().cast("array<bigint>")).alias("skip"))
    return listed.mapInPandas(run, "uid bigint, rank int, mid bigint, score double")


class Catalogue:
    """Vectors with ids, sorted by length, to be searched for the largest products with other vectors."""

    def __init__(self, mids: np.ndarray, vectors: np.ndarray):
        lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.mids, self.vectors, self.lengths = mids[order], vectors[order], lengths[order]
        self.by_id = np.argsort(self.mids)

    def best(self, own: np.ndarray, k: int, positive: bool = True, skip: list = ()) -> tuple[np.ndarray, ...]:
        """Row of `own`, rank, id and product of the `k` largest products of every row, ties by smaller id.

        The vectors pass in chunks, multiplied in single precision. Only products that may enter a
        list, given the error of that, are computed in double precision and sorted. A row is
        done once no later vector is long enough to enter its list.
        """
        reach = np.linalg.norm(own, axis=1)
        scores, ids = np.full((len(own), k), -np.inf), np.full((len(own), k), np.iinfo(np.int64).max)
        gone_row, gone_col = _places(skip, self.mids, self.by_id)
        longest = self.lengths[0] * reach.max(initial=0) if len(self.mids) else 0
        kind = np.float32 if longest < 1e30 else np.float64
        rough = own.astype(kind)
        open_ = np.arange(len(own))
        for at in range(0, len(self.mids), _CHUNK):
            # Scores are compared at a fixed number of places, so a bound this close may still tie.
            open_ = open_[reach[open_] * self.lengths[at] + 10.0**-SCORE_DIGITS >= scores[open_, -1]]
            if not len(open_):
                break
            found = rough[open_] @ self.vectors[at:at + _CHUNK].astype(kind, copy=False).T
            inside = (gone_col >= at) & (gone_col < at + _CHUNK)
            place = np.full(len(own), -1)
            place[open_] = np.arange(len(open_))
            rows, cols = place[gone_row[inside]], gone_col[inside] - at
            found[rows[rows >= 0], cols[rows >= 0]] = -np.inf
            error = reach[open_] * self.lengths[at] * (own.shape[1] + 2) * 2.0**-23 + 10.0**-SCORE_DIGITS
            least = scores[open_, -1]
            if at == 0 and found.shape[1] > k:
                least = np.partition(found, -k, axis=1)[:, -k] - error
            least = np.maximum(least - error, -error if positive else np.finfo(kind).min)
            # Few of many products pass; in a flat array they are found several times faster.
            row, col = np.divmod(np.flatnonzero(found >= least.astype(kind)[:, None]), found.shape[1])
            self._enter(scores, ids, open_[row], at + col, own, positive)
        row, col = np.nonzero(scores > -np.inf)
        return row, (col + 1).astype(np.int32), ids[row, col], scores[row, col]

    def _enter(self, scores: np.ndarray, ids: np.ndarray, row: np.ndarray, col: np.ndarray, own: np.ndarray, positive: bool) -> None:
        """Put the products of the pairs (`row`, `col`) in their places of the lists `scores` and `ids`."""
        exact = np.einsum("ij,ij->i", own[row], self.vectors[col].astype(np.float64))
        if positive:
            row, col, exact = row[exact > 0], col[exact > 0], exact[exact > 0]
        k, changed = scores.shape[1], np.unique(row)
        row = np.concatenate((row, np.repeat(changed, k)))
        score = np.concatenate((exact, scores[changed].ravel()))
        mid = np.concatenate((self.mids[col], ids[changed].ravel()))
        order = np.lexsort((mid, -np.round(score, SCORE_DIGITS), row))
        row, score, mid = row[order], score[order], mid[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        first = place < k
        scores[row[first], place[first]], ids[row[first], place[first]] = score[first], mid[first]


def _places(skipped: list, mids: np.ndarray, by_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and catalogue place of every skipped id that is in the catalogue."""
    sizes = [0 if s is None else len(s) for s in skipped]
    rows = np.repeat(np.arange(len(skipped)), sizes)
    if not len(rows) or not len(mids):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    wanted = np.concatenate([np.asarray(s, np.int64) for s, n in zip(skipped, sizes) if n])
    at = np.minimum(np.searchsorted(mids, wanted, sorter=by_id), len(mids) - 1)
    known = mids[by_id[at]] == wanted
    return rows[known], by_id[at[known]]

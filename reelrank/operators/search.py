"""Movie search over a postings table: BM25 relevance, typo-tolerant genre match, more-like-this.

The index is a plain table (field, term, mid, tf, dl) plus per-field
statistics; every search is a join of a query table against it, so any
number of queries run as one job.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.constants import BM25_B, BM25_K1, SEARCH_FIELDS
from reelrank.functions.text import strip_ws, tokens
from reelrank.operators.ranking import SCORE_DIGITS, by_score, top_k
from reelrank.operators.similarity import block_count
from reelrank.sources.tables import materialize


def field_tokens(docs: DataFrame, fields: Sequence[str] = SEARCH_FIELDS) -> DataFrame:
    """(field, mid, terms, dl) for every field value that has at least one token."""
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    long = docs.select("mid", F.inline(cells))
    return (
        long.select("field", "mid", tokens("value").alias("terms"))
        .withColumn("dl", F.size("terms"))
        .where(F.col("dl") > 0)
    )


def build_index(docs: DataFrame, fields: Sequence[str] = SEARCH_FIELDS) -> DataFrame:
    """Postings (field, term, mid, tf, dl): each term's count in each field of each movie."""
    return (
        field_tokens(docs, fields)
        .select("field", "mid", "dl", F.explode("terms").alias("term"))
        .groupBy("field", "term", "mid", "dl")
        .agg(F.count(F.lit(1)).cast("int").alias("tf"))
        .select("field", "term", "mid", "tf", F.col("dl").cast("int").alias("dl"))
    )


def field_stats(postings: DataFrame) -> DataFrame:
    """(field, n_docs, avgdl) over the movies that have a token in the field."""
    per_doc = postings.select("field", "mid", "dl").distinct()
    return per_doc.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl")
    )


def scored_postings(postings: DataFrame, k1: float = BM25_K1, b: float = BM25_B) -> DataFrame:
    """Postings with idf and bm25 per row; df counts the movies holding the term in the field."""
    doc_freq = postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    stats = field_stats(postings)
    idf = F.log(1 + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("tf") + k1 * (1 - b + b * F.col("dl") / F.col("avgdl"))
    return (
        postings.join(doc_freq, ["field", "term"])
        .join(F.broadcast(stats), "field")  # one row per text field
        .withColumn("idf", idf)
        .withColumn("bm25", F.col("idf") * F.col("tf") * (k1 + 1) / norm)
    )


def search(queries: DataFrame, scored: DataFrame, n: int = 100, fields: Sequence[str] = ("name", "descri")) -> DataFrame:
    """Rank movies for each (req_id, text): sum of BM25 over query terms per field, best field wins.

    Requests for the same words share one ranking, which joins them as one row.
    """
    asked = queries.select("req_id", F.array_join(F.array_sort(F.array_distinct(tokens("text"))), " ").alias("q")).where("q <> ''")
    hits = _query_blocks(asked.select("q").distinct(), scored.where(F.col("field").isin(*fields)), n)
    return _answers(asked, top_k(hits, ["q"], [by_score(), F.asc("mid")], n))


def _answers(asked: DataFrame, ranked: DataFrame) -> DataFrame:
    """(req_id, rank, mid, score): every request (`req_id`, `q`) with the ranking of its `q`."""
    lists = ranked.groupBy("q").agg(F.collect_list(F.struct(F.col("rank").cast("int").alias("rank"), "mid", "score")).alias("hits"))
    return asked.join(lists, "q").select("req_id", F.inline("hits"))


def _query_blocks(words: DataFrame, postings: DataFrame, n: int, query_rows: int = 16384, movie_rows: int = 16384) -> DataFrame:
    """(`q`, `mid`, `score`): per query its best `n` movies in every movie block.

    Queries and movies are hashed into bounded blocks. A block of queries gets the postings of its own
    words only, and sums them movie by movie in its task, so single matches are never shuffled.
    """
    words = materialize(words)
    n_queries = block_count(words.count(), query_rows)
    n_movies = block_count(postings.select("mid").distinct().count(), movie_rows)
    asked = words.select("q", F.pmod(F.xxhash64("q"), F.lit(n_queries)).alias("qb"))
    terms = asked.select("qb", F.explode(F.split("q", " ")).alias("term")).distinct()
    # A fresh alias keeps the two cogrouped sides apart although both come from one table.
    right = postings.join(terms, "term").select(
        F.col("qb").alias("qb"), F.pmod(F.xxhash64("mid"), F.lit(n_movies)).cast("int").alias("mb"), "field", "term", "mid", "bm25")
    left = asked.select(F.col("qb").alias("qb"), F.explode(F.sequence(F.lit(0), F.lit(n_movies - 1))).alias("mb"), "q")

    def kernel(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        mids, place = np.unique(found["mid"].to_numpy(np.int64), return_inverse=True)
        bm25 = found["bm25"].to_numpy(np.float64)
        at = found.groupby(["field", "term"]).indices
        fields = found["field"].unique()
        out = []
        for q in queries["q"] if len(mids) else ():
            best = np.zeros(len(mids))
            for field in fields:
                hits = [at[field, term] for term in q.split(" ") if (field, term) in at]
                if hits:
                    hit = np.concatenate(hits)
                    best = np.maximum(best, np.bincount(place[hit], bm25[hit], len(mids)))
            some = np.flatnonzero(best > 0)
            first = some[np.lexsort((mids[some], -np.round(best[some], SCORE_DIGITS)))[:n]]
            out.append(pd.DataFrame({"q": q, "mid": mids[first], "score": best[first]}))
        return pd.concat(out) if out else pd.DataFrame({"q": [], "mid": [], "score": []})

    return left.groupBy("qb", "mb").cogroup(right.groupBy("qb", "mb")).applyInPandas(kernel, "q string, mid bigint, score double")


def allowed_edits(length: Column) -> Column:
    """Edits tolerated for a query of the given length: 0 up to 2 characters, 1 up to 5, else 2."""
    return F.when(length <= 2, F.lit(0)).when(length <= 5, F.lit(1)).otherwise(F.lit(2))


def similar_words(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(`q`, `term`, `edits`) for every word and vocabulary term within the word's allowed edits.

    A term cut into one piece more than there may be edits keeps at least one piece whole, and the
    word holds it at most that many places away. So pairs are found by equal pieces, and only
    these are measured. Work grows with the two lists, not with their product.
    """
    start, size = F.expr("i * l div n"), F.expr("(i + 1) * l div n - i * l div n")
    pieces = (
        vocabulary.select("term", F.length("term").alias("l"), F.explode(F.sequence(F.lit(1), F.lit(3))).alias("n"))
        .where("l >= n")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
        .select("n", "l", "i", F.substring("term", start + 1, size).alias("piece"), "term")
    )
    places = (
        words.select("q", F.length("q").alias("own")).where("own > 0").distinct()
        .withColumn("n", allowed_edits(F.col("own")) + 1)
        .select("*", F.explode(F.sequence(F.greatest("n", F.expr("own - n + 1")), F.expr("own + n - 1"))).alias("l"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
        .select("*", start.alias("start"), size.alias("size"), F.explode(F.sequence(F.expr("1 - n"), F.expr("n - 1"))).alias("shift"))
        .where("start + shift >= 0 and start + shift + size <= own")
        .select("n", "l", "i", F.substring("q", F.expr("start + shift + 1"), F.col("size")).alias("piece"), "q")
    )
    return (
        places.join(pieces, ["n", "l", "i", "piece"]).select("q", "term").distinct()
        .withColumn("edits", F.levenshtein("q", "term", 2))
        .where((F.col("edits") >= 0) & (F.col("edits") <= allowed_edits(F.length("q"))))
    )


def fuzzy_search(queries: DataFrame, scored: DataFrame, n: int = 100, field: str = "genres") -> DataFrame:
    """Typo-tolerant whole-query match against the terms of one field.

    Similar terms of the field's vocabulary are found by `similar_words`. As a movie counts by its best
    term, its place in the ranking is never before that in this term's own list. So every term gives its
    best `n` movies, once for each weight that it has in some query, and only these meet the queries.
    """
    asked = queries.select("req_id", F.lower(strip_ws("text")).alias("q")).where("q <> ''")
    postings = scored.where(F.col("field") == field)
    weight = 1 - F.col("edits") / F.least(F.length("q"), F.length("term"))
    pairs = materialize(similar_words(asked, postings.select("term").distinct()).select("q", "term", weight.alias("weight")))
    hits = pairs.select("term", "weight").distinct().join(postings, "term").select(
        "term", "weight", "mid", (F.col("bm25") * F.col("weight")).alias("score"))
    lists = top_k(hits, ["term", "weight"], [by_score(), F.asc("mid")], n).drop("rank")
    per_movie = pairs.join(lists, ["term", "weight"]).groupBy("q", "mid").agg(F.max("score").alias("score"))
    return _answers(asked, top_k(per_movie, ["q"], [by_score(), F.asc("mid")], n))


def more_like_this(
    seeds: DataFrame,
    scored: DataFrame,
    n: int = 100,
    max_terms: int = 25,
    min_tf: int = 2,
    min_df: int = 5,
    min_match_share: float = 0.3,
) -> DataFrame:
    """Movies resembling each seed movie through the seed's most distinctive repeated terms.

    A seed keeps its best `max_terms` (field, term) pairs by tf * idf among
    those with tf >= min_tf and df >= min_df; a hit holds at least
    max(1, floor(min_match_share * k)) of them and scores the sum of their BM25.
    """
    seed_terms = (
        scored.join(seeds.select(F.col("mid").alias("src_mid")), F.col("mid") == F.col("src_mid"))
        .where((F.col("tf") >= min_tf) & (F.col("df") >= min_df))
        .withColumn("weight", F.col("tf") * F.col("idf"))
    )
    chosen = top_k(seed_terms, ["src_mid"], [F.desc("weight"), F.asc("field"), F.asc("term")], max_terms, "pos")
    chosen = chosen.select("src_mid", "field", "term")
    # Only postings of terms some seed selected can contribute to a hit.
    postings = scored.select("field", "term", "mid", "bm25").join(
        chosen.select("field", "term").distinct(), ["field", "term"], "left_semi"
    )
    scored_pairs = _match_blocks(chosen, postings, n, min_match_share)
    return top_k(scored_pairs, ["src_mid"], [by_score(), F.asc("mid")], n).select(
        "src_mid", F.col("rank").cast("int").alias("rank"), "mid", "score"
    )


def _match_blocks(chosen: DataFrame, postings: DataFrame, n: int, share: float,
                  block_rows: int = 1024) -> DataFrame:
    """Per seed, its best `n` movies in every movie block by summed BM25, among movies matching enough terms.

    Seeds and movies are hashed into bounded blocks; each (seed block, movie
    block) pair is one cogrouped group that scores all its seeds against all
    its movies with two matrix products over a local term index (matched
    count and BM25 sum), instead of materialising one row per matching
    (seed, term, movie).
    """
    n_seeds = block_count(chosen.select("src_mid").distinct().count(), block_rows)
    n_movies = block_count(postings.select("mid").distinct().count(), block_rows)
    # Fresh aliases keep the two cogrouped sides apart although both come from one index.
    left = chosen.select(
        F.col("src_mid").alias("src_mid"), F.col("field").alias("field"), F.col("term").alias("term"),
        F.pmod(F.xxhash64("src_mid"), F.lit(n_seeds)).cast("int").alias("sb"),
        F.explode(F.sequence(F.lit(0), F.lit(n_movies - 1))).alias("mb"),
    )
    right = postings.select(
        F.col("mid").alias("mid"), F.col("field").alias("field"), F.col("term").alias("term"),
        F.col("bm25").alias("bm25"),
        F.pmod(F.xxhash64("mid"), F.lit(n_movies)).cast("int").alias("mb"),
        F.explode(F.sequence(F.lit(0), F.lit(n_seeds - 1))).alias("sb"),
    )

    def kernel(seeds: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
        if len(seeds) == 0 or len(movies) == 0:
            return pd.DataFrame({"src_mid": [], "mid": [], "score": []})
        terms = pd.concat([seeds[["field", "term"]], movies[["field", "term"]]], ignore_index=True)
        codes, _ = pd.factorize(pd.MultiIndex.from_frame(terms))
        s_codes, m_codes = codes[: len(seeds)], codes[len(seeds):]
        s_ids, s_row = np.unique(seeds["src_mid"].to_numpy(dtype=np.int64), return_inverse=True)
        m_ids, m_row = np.unique(movies["mid"].to_numpy(dtype=np.int64), return_inverse=True)
        width = int(codes.max()) + 1
        chosen_m = np.zeros((len(s_ids), width))
        chosen_m[s_row, s_codes] = 1.0
        weight_m = np.zeros((len(m_ids), width))
        weight_m[m_row, m_codes] = movies["bm25"].to_numpy(dtype=np.float64)
        present = (weight_m != 0).astype(np.float64)
        present[m_row, m_codes] = 1.0
        matched = chosen_m @ present.T
        total = chosen_m @ weight_m.T
        k = chosen_m.sum(axis=1)
        need = np.maximum(1.0, np.floor(k * share))
        ok = (matched >= need[:, None]) & (s_ids[:, None] != m_ids[None, :])
        keyed = np.where(ok, -np.round(total, 9), np.inf)
        order = np.argsort(keyed, axis=1, kind="stable")[:, :n]
        rows = np.repeat(np.arange(len(s_ids)), order.shape[1])
        cols = order.ravel()
        keep = ok[rows, cols]
        return pd.DataFrame({
            "src_mid": s_ids[rows[keep]], "mid": m_ids[cols[keep]], "score": total[rows[keep], cols[keep]],
        })

    return (
        left.groupBy("sb", "mb")
        .cogroup(right.groupBy("sb", "mb"))
        .applyInPandas(kernel, "src_mid bigint, mid bigint, score double")
    )

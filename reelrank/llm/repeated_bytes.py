"""Removal of every long byte string that occurs more than once, with suffix arrays.

1. A window is a string of `window` bytes. Of the grams of `gram` bytes in a window, the
   one with the smallest hash is its anchor, so equal windows have equal anchors. The
   windows of a text that share an anchor lie side by side and form a block. All windows
   of all texts are in exactly one block each.
2. Only blocks whose anchor occurs twice can hold a repeated window. Equal blocks
   are repeated whole; of each, one goes on.
3. Blocks with the same anchor meet in a shard of bounded size, where a suffix array with its
   common prefixes finds the repeated windows exactly, byte by byte.
4. An anchor with more blocks than a shard may hold is dealt over several. They are merged afterwards:
   each sends one fingerprint for every different window, and binary search in the sorted
   fingerprints tells which windows other shards hold too. The work grows with the
   number of blocks, not with its square.

Texts are judged as they come in, so all copies go, the first one too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.suffix_array import Suffixes
from reelrank.llm.terms import ranges
from reelrank.operators.joins import checked_broadcast
from reelrank.sources.tables import materialize

_CHUNK = 1 << 20  # positions that are hashed at a time
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_LOW = np.uint64(0xFFFFFFFF)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """64-bit hash of the `gram` bytes from every position on."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=sums[1:])
    x = (sums[gram:] - sums[:-gram]) * _powers(pow(_BASE, -1, 1 << 64), n - gram + 1)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _anchors(hashes: np.ndarray, span: int) -> np.ndarray:
    """Position of the smallest of the next `span` hashes, the first one of equals, for every position."""
    least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    return (least & _LOW).astype(np.int64)


def text_blocks(texts: pa.Array, window: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, place, size in bytes, anchor hash and content hash of every block of some texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    # Long texts are cut into pieces that share all but one byte of a window, so no window is lost or doubled.
    windows = np.maximum(np.diff(offsets) - window + 1, 0)
    count = -(-windows // _CHUNK)
    row = np.repeat(np.arange(len(texts)), count)
    begin = offsets[row] + _CHUNK * ranges(np.zeros(len(texts), np.int64), count)
    end = np.minimum(begin + _CHUNK + window - 1, offsets[row + 1])
    taken = np.concatenate(([0], np.cumsum(end - begin)))
    first = 0
    while first < len(row):
        last = max(first + 1, int(np.searchsorted(taken, taken[first] + _CHUNK, "right")) - 1)
        joined = np.concatenate([data[a:b] for a, b in zip(begin[first:last], end[first:last])])
        starts, sizes = taken[first:last] - taken[first], (end - begin)[first:last]
        hashes = _gram_hashes(joined, gram)
        anchors = _anchors(hashes, window - gram + 1)
        at = ranges(starts, sizes - window + 1)  # windows within one piece
        anchor = anchors[at]
        new = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        low, high = at[new], at[np.append(new[1:], len(at)) - 1] + window
        piece = np.searchsorted(starts, low, "right") - 1
        view = memoryview(joined)
        prints = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(low.tolist(), high.tolist())), np.uint64, len(low))
        rows = row[first:last][piece]
        yield rows, low - starts[piece] + begin[first:last][piece] - offsets[rows], high - low, hashes[anchor[new]].view(np.int64), prints.view(np.int64)
        first = last


def _blocks(texts: DataFrame, window: int, gram: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, at, size, anchor, print_ in text_blocks(batch.column("text"), window, gram):
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(rows)), batch.column("key").take(pa.array(rows)), pa.array(at), pa.array(size, pa.int32()),
                    pa.array(anchor), pa.array(print_)], ["id", "key", "at", "size", "anchor", "print"])

    return texts.mapInArrow(cut, "id long, key long, at long, size int, anchor long, print long")


def _spans(flags: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) byte of every run of flagged windows."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2] + window - 1


def _shard(window: int):
    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        """Repeated parts of each block; for blocks dealt over several shards also a fingerprint of each different window."""
        texts = rows.bytes.to_list()
        suffixes = Suffixes(texts)
        long = suffixes.shared >= window
        again = long.copy()
        again[suffixes.before[long]] = True
        out = []
        for k, text in enumerate(texts):
            own = slice(suffixes.starts[k], suffixes.starts[k] + len(text) - window + 1)
            begin, end = _spans(again[own], window)
            out.append((k, begin, end, np.zeros(len(begin), np.int64)))
            if rows.dealt.iloc[k]:
                new = np.flatnonzero(~long[own])
                prints = [xxhash.xxh3_64_intdigest(text[a:a + window]) - 2**63 for a in new.tolist()]
                out.append((k, new, np.zeros(len(new), np.int64), np.array(prints, np.int64)))
        block = np.repeat([k for k, *_ in out], [len(b) for _, b, *_ in out])
        return pd.DataFrame({
            "anchor": rows.anchor.to_numpy()[block], "print": rows.print.to_numpy()[block], "begin": np.concatenate([o[1] for o in out]),
            "end": np.concatenate([o[2] for o in out]), "window": np.concatenate([o[3] for o in out])})

    return repeated


def _elsewhere(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows whose fingerprint comes from more than one shard."""
    prints = np.sort(rows.window.to_numpy())
    copies = np.searchsorted(prints, rows.window, "right") - np.searchsorted(prints, rows.window)
    return rows.loc[copies > 1, ["anchor", "print", "begin"]]


def _repeated_parts(texts: DataFrame, hits: DataFrame, window: int, shard_blocks: int) -> DataFrame:
    """(`anchor`, `print`, `begin`, `end`): what is repeated of every different block."""
    kinds = materialize(hits.groupBy("anchor", "print").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "key", "at", "size")).alias("place"), F.max("open").alias("open")))
    open_ = kinds.where("open").select("anchor", "print", "place.*")
    places = open_.groupBy("id", "key").agg(F.collect_list(F.struct("at", "size", "anchor", "print")).alias("blocks"))
    sources = texts.join(checked_broadcast(materialize(places.select("id", "key"))), ["id", "key"], "left_semi").dropDuplicates(["id", "key"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, blocks in zip(batch.column("text"), batch.column("blocks")):
                data, found = text.as_buffer(), blocks.as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([b["anchor"] for b in found], pa.int64()), pa.array([b["print"] for b in found], pa.int64()),
                    pa.array([data[b["at"]:b["at"] + b["size"]].to_pybytes() for b in found], pa.binary())], ["anchor", "print", "bytes"])

    parts = kinds.where("open").groupBy("anchor").agg(F.ceil(F.count("*") / shard_blocks).cast("int").alias("parts"))
    shards = max(1, -(-open_.count() // (shard_blocks // 2)))
    blocks = (
        sources.join(places, ["id", "key"]).select("text", "blocks").mapInArrow(fetch, "anchor long, print long, bytes binary")
        .join(materialize(parts), "anchor")
        .withColumn("shard", F.pmod(F.xxhash64("anchor", F.pmod("print", "parts")), F.lit(shards)))
        .select("anchor", "print", "bytes", "shard", (F.col("parts") > 1).alias("dealt"))
    )
    # Few shards a task, since they hold little text for the work they make.
    blocks = blocks.repartition(max(1, shards // 4), "shard")
    found = materialize(blocks.groupBy("shard").applyInPandas(_shard(window), "anchor long, print long, begin long, end long, window long"))
    prints = found.where("end = 0")
    slots = max(1, prints.count() >> 18)
    merged = prints.groupBy(F.pmod(F.xxhash64("anchor", "window"), F.lit(slots))).applyInPandas(
        _elsewhere, "anchor long, print long, begin long").withColumn("end", F.col("begin") + window)
    whole = kinds.where("copies > 1").select("anchor", "print", F.lit(0).cast("long").alias("begin"), F.col("place.size").cast("long").alias("end"))
    return whole.union(found.where("end > 0").drop("window")).union(merged)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, runs, kept = [], [], [], []
        for text, cuts in zip(batch.column("text"), batch.column("cuts")):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            gone = np.zeros(len(data) + 1, np.int32)
            if cuts.is_valid:
                spans = cuts.values.flatten()
                np.add.at(gone, spans[0].to_numpy(), 1)
                np.add.at(gone, spans[1].to_numpy(), -1)
            gone = np.cumsum(gone[:-1]) > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            runs.append(int(gone[:1].sum() + np.count_nonzero(gone[1:] & ~gone[:-1])))
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if runs[-1] else data)
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
            pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 400,
                          gram: int = 200, shard_blocks: int = 4096) -> DataFrame:
    """Every text without the bytes that a string of `window` bytes covers that also starts anywhere else.

    Returns one row per input row: `id`, `n_bytes` of the text in UTF-8, `n_removed`, `n_spans` (runs
    of removed bytes) and `kept`, the remaining bytes, which may begin or end within a character.

    Strings never reach from one text into another; copies within a text count, also where
    they overlap. Null counts as an empty text. Every row is a text of its own, so a
    long text that is repeated, id or not, goes whole. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # Equal texts have equal results, so the id only tells apart texts with equal hashes.
    keyed = rows.select(F.coalesce("id", F.lit(0).cast("long")).alias("id"), F.xxhash64("text").alias("key"), "text")
    blocks = _blocks(keyed.where(F.octet_length("text") >= window), window, gram)
    anchors = materialize(blocks.groupBy("anchor").agg(F.count("*").alias("n"), F.min("print").alias("low"), F.max("print").alias("high"))
                          .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("open")))
    hits = materialize(blocks.join(anchors, "anchor"))
    # Saved before the join, so that the join may split a passage that much of the corpus holds.
    parts = materialize(_repeated_parts(keyed, hits, window, shard_blocks))
    cuts = hits.join(parts, ["anchor", "print"]).groupBy("id", "key").agg(
        F.collect_set(F.struct((F.col("at") + F.col("begin")).alias("begin"), (F.col("at") + F.col("end")).alias("end"))).alias("cuts"))
    done = rows.withColumns({"real": F.col("id"), "id": F.coalesce("id", F.lit(0).cast("long")), "key": F.xxhash64("text")})
    return done.join(cuts, ["id", "key"], "left").select(F.col("real").alias("id"), "text", "cuts").mapInArrow(
        _cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")

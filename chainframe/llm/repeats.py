"""Removal of long repeated byte strings, found by refining an interleave of Burrows-Wheeler transforms."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from chainframe.llm.text import bound_batches, row_key, stored

_SEED_BYTES = 32
_POSITION_BITS = 28


def anchored_segments(data: bytes, length: int) -> list[tuple[int, int, int, int]]:
    """``(anchor, start, end, seed)``: runs of ``length``-byte windows that share their smallest 32-byte seed.

    ``seed`` is where it stands in the run.

    Equal windows have equal anchors wherever they stand, so only segments of
    one anchor can hold a repeated string.
    """
    n = len(data) - length + 1
    if n <= 0:
        return []
    h = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    size, factor = 1, 0x9E3779B97F4A7C15
    while size < _SEED_BYTES:
        h = h[:-size] * np.uint64(factor) + h[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    low = (h >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | np.arange(len(h), dtype=np.uint64)
    width, span = length - _SEED_BYTES + 1, 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    low = np.minimum(low[:n], low[width - span:width - span + n])
    cuts = np.flatnonzero(np.diff(low)) + 1
    starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [n]))
    anchors = (low[starts] >> np.uint64(_POSITION_BITS)).astype(np.int64)
    seeds = (low[starts] & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64) - starts
    return list(zip(anchors.tolist(), starts.tolist(), (ends + length - 1).tolist(), seeds.tolist()))


def repeated_windows(segments: list[bytes], length: int) -> list[np.ndarray]:
    """For each segment a mask of its ``length``-byte windows that start at another place, too.

    Every segment is a shard whose suffixes start in text order.  A round reads
    the two characters before each suffix (the Burrows-Wheeler transform of the
    interleaved shards) and deals the suffixes by them, which sorts them by two
    more symbols; groups part where the common prefix ends.  A suffix alone in
    its group stays alone however far it grows to the left, so it leaves.  The
    suffixes start where whole windows end: those left when they have grown to
    ``length`` are the repeated intervals.
    """
    text = np.frombuffer(b"".join(segments), dtype=np.uint8)
    sizes = np.array([len(s) for s in segments])
    begin = np.cumsum(sizes) - sizes
    windows = np.maximum(sizes - length + 1, 0)
    order = np.arange(windows.sum()) + np.repeat(begin + length - (np.cumsum(windows) - windows), windows)
    group = np.zeros(len(order), dtype=np.int32)
    pairs = text[:-1].astype(np.uint16) << 8 | text[1:]
    for step in [1] * (length % 2) + [2] * (length // 2):
        if not len(order):
            break
        order = order - step
        symbols = (text if step == 1 else pairs)[order]
        dealt = np.argsort(symbols, kind="stable")
        symbols, group = symbols[dealt], group[dealt]
        parted = np.concatenate(([True], (symbols[1:] != symbols[:-1]) | (group[1:] != group[:-1]), [True]))
        shared = ~(parted[:-1] & parted[1:])
        order, group = order[dealt][shared], np.cumsum(parted[:-1], dtype=np.int32)[shared]
    mask = np.zeros(len(text), dtype=bool)
    mask[order] = True
    return [mask[b:b + n] for b, n in zip(begin, windows)]


def window_blocks(data: bytes, seed: int, length: int, step: int) -> Iterator[tuple[int, int, bool, bytes]]:
    """``(a, b, whole, digest)`` of the segment's windows ``a`` to ``b``, dealt by their distance from the seed.

    Equal windows start equally far from their seeds, so they fall in equal
    blocks of ``step`` distances.  The bytes that all windows of a block share
    (``whole`` false) must occur again for any of them to be repeated; when
    all bytes of a full block do (``whole`` true), each of them is.
    """
    windows = len(data) - length + 1
    for near in range((seed - windows + 1) // step * step, seed + 1, step):
        first, last = seed - near - step + 1, seed - near
        a, b = max(first, 0), min(last + 1, windows)
        yield a, b, False, xxhash.xxh3_128_digest(data[last:first + length])
        if b - a == step:
            yield a, b, True, xxhash.xxh3_128_digest(data[first:last + length])


def repeated_blocks(pieces: DataFrame, length: int) -> DataFrame:
    """``segment, a, b``: windows of ``pieces(segment, seed, data)`` that occur in another piece.

    Digests are counted, first of blocks of windows and then of the single
    windows in blocks left open, so no task needs the pieces of one anchor together.
    """
    step = int(length ** 0.5)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(s, *block) for s, seed, data in zip(batch["segment"], batch["seed"], batch["data"])
                    for block in window_blocks(bytes(data), seed, length, step)]
            yield pd.DataFrame(rows, columns=["segment", "a", "b", "whole", "digest"])

    def singles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(s, w, w + 1, xxhash.xxh3_128_digest(data[w:w + length]))
                    for s, data, runs in zip(batch["segment"], batch["data"], batch["runs"])
                    for r in runs for w in range(r["a"], r["b"])]
            yield pd.DataFrame(rows, columns=["segment", "a", "b", "digest"])

    def again(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy("digest").count().where("count > 1"), "digest", "left_semi")

    dealt = stored(pieces.mapInPandas(blocks, "segment binary, a int, b int, whole boolean, digest binary"), "window-blocks")
    judged = stored(again(dealt).groupBy("segment", "a", "b").agg(F.max("whole").alias("whole")), "judged-blocks")
    left = judged.where("not whole").groupBy("segment").agg(F.collect_list(F.struct("a", "b")).alias("runs"))
    windows = stored(pieces.join(left, "segment").select("segment", "data", "runs")
                     .mapInPandas(singles, "segment binary, a int, b int, digest binary"), "windows")
    return judged.where("whole").select("segment", "a", "b").unionByName(again(windows).select("segment", "a", "b"))


def _runs(mask: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def remove_repeats(docs: DataFrame, length: int = 400, task_bytes: int = 2_000_000) -> DataFrame:
    """Every text without the bytes covered by a ``length``-byte string that starts anywhere else.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans``.
    Strings lie within one text and are judged on the input.  Null texts are
    empty; repeated rows are repeats of each other.  Segments of one anchor are
    refined together up to ``task_bytes``; beyond, their windows are counted by digest.
    Anchors are dealt to groups of an eighth of that, which a processor's cache can hold.
    """
    bound_batches(docs.sparkSession)
    keyed = docs.select("doc_id", "text", row_key("doc_id", "text").alias("row_key"))

    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["row_key"], batch["text"]):
                data = (text or "").encode("utf-8", "replace")
                rows += [(key, a, s, e, p, xxhash.xxh3_128_digest(data[s:e])) for a, s, e, p in anchored_segments(data, length)]
            yield pd.DataFrame(rows, columns=["row_key", "anchor", "start", "end", "seed", "segment"])

    places = stored(keyed.select("row_key", "text").mapInPandas(
        segment, "row_key long, anchor long, start int, end int, seed int, segment binary"), "segments")
    distinct = places.groupBy("anchor", "segment").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "start", "end", "seed")).alias("first"))
    distinct = stored(distinct, "distinct-segments")
    shared = (distinct.groupBy("anchor").agg(F.count("*").alias("n"), F.sum(F.col("first.end") - F.col("first.start")).alias("bytes"))
              .where("n > 1").select("anchor", "bytes", (F.col("bytes") > task_bytes).alias("hot")))
    asked = distinct.join(shared, "anchor").select("anchor", "segment", "hot", "first.*")
    volume, any_hot = shared.agg(F.sum(F.when(~F.col("hot"), F.col("bytes"))), F.max("hot")).first()
    buckets = 1 + 8 * int(volume or 0) // task_bytes

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["wanted"]):
                data = text.encode("utf-8", "replace")
                rows += [(w["anchor"] % buckets, w["segment"], w["seed"], data[w["start"]:w["end"]]) for w in wanted]
            yield pd.DataFrame(rows, columns=["bucket", "segment", "seed", "data"])

    def pieces(segments: DataFrame) -> DataFrame:
        wanted = segments.groupBy("row_key").agg(
            F.collect_list(F.struct("anchor", "segment", "start", "end", "seed")).alias("wanted"))
        return (keyed.dropDuplicates(["row_key"]).join(wanted, "row_key").select("text", "wanted")
                .mapInPandas(cut, "bucket long, segment binary, seed int, data binary"))

    def refine(group: pd.DataFrame) -> pd.DataFrame:
        masks = repeated_windows([bytes(d) for d in group["data"]], length)
        return pd.DataFrame([(s, a, b) for s, m in zip(group["segment"], masks) for a, b in _runs(m)],
                            columns=["segment", "a", "b"])

    found = stored(pieces(asked.where("not hot")).groupBy("bucket").applyInPandas(refine, "segment binary, a int, b int"),
                   "repeated-windows")
    if any_hot:
        found = found.unionByName(repeated_blocks(stored(pieces(asked.where("hot")), "hot-segments"), length))
    copied = distinct.where("copies > 1").select("segment", F.lit(0).alias("a"),
                                                 (F.col("first.end") - F.col("first.start") - length + 1).alias("b"))
    repeated = found.unionByName(copied).groupBy("segment").agg(F.collect_list(F.struct("a", "b")).alias("runs"))
    covered = (places.join(repeated, "segment").select("row_key", "start", F.explode("runs").alias("r"))
               .groupBy("row_key").agg(F.collect_set(F.struct(
                   (F.col("start") + F.col("r.a")).alias("a"), (F.col("start") + F.col("r.b") + length - 1).alias("b"))).alias("runs")))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: int, end: int>>")
    def remove(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, parts in zip(texts, runs):
            data, spans = (text or "").encode("utf-8", "replace"), []
            for a, b in sorted((r["a"], r["b"]) for r in (parts if parts is not None else ())):
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(b, spans[-1][1])
                else:
                    spans.append([a, b])
            kept, at = hashlib.sha256(), 0
            for a, b in spans:
                kept.update(data[at:a])
                at = b
            kept.update(data[at:])
            rows.append((len(data), sum(b - a for a, b in spans), len(spans), kept.hexdigest(),
                         [{"start": a, "end": b} for a, b in spans]))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    return keyed.join(covered, "row_key", "left").select("doc_id", remove("text", "runs").alias("r")).select("doc_id", "r.*")

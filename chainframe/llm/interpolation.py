"""Language-model scoring by deleted interpolation of word n-grams."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from chainframe.llm.text import bound_batches, stored, word_hashes

_END = b" "
_BUCKETS = 64


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of an end token and then of every text's words and its end token; tokens per text."""
    words, sizes = [_END], []
    for text in texts:
        parts = (text or "").encode("utf-8", "replace").lower().split()
        words += parts
        words.append(_END)
        sizes.append(len(parts) + 1)
    return word_hashes(words), np.array(sizes, dtype=np.int64)


def _keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of words (even) and of words with the one before (odd), sorted; where each word's and then each pair's is."""
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    pairs ^= pairs >> np.uint64(32)
    return np.unique(np.concatenate((hashes[1:] & ~np.uint64(1), pairs | np.uint64(1))), return_inverse=True)


def _packed(values: np.ndarray) -> bytes:
    """Compressed whole numbers: the lowest bytes of all come first, then the next ones, so that small numbers take little."""
    return pa.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.input_stream(pa.py_buffer(data), compression="zstd").read(), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def _ranges(keys: np.ndarray, ranges: int) -> list[np.ndarray]:
    """Sorted ``keys`` cut into equal ranges of the key space."""
    edges = [(k << 64) // ranges for k in range(1, ranges)]
    return np.split(keys, np.searchsorted(keys, np.array(edges, dtype=np.uint64)))


def mixture_weights(bins: pd.DataFrame, steps: int = 60) -> np.ndarray:
    """Weights (bucket, order) of uniform, word and pair estimates, by expectation-maximisation.

    ``bins`` hold how many training tokens have given estimates when the token
    itself is deleted from the counts, by the frequency bucket of the context.
    """
    weights = np.full((_BUCKETS, 3), 1 / 3)
    for bucket, rows in bins.groupby("bucket"):
        p, n = rows[["p0", "p1", "p2"]].to_numpy(), rows["n"].to_numpy(dtype=float)
        own = weights[bucket]
        for _ in range(steps):
            part = p * own
            own = (n[:, None] * part / part.sum(1, keepdims=True)).sum(0) + 1e-3
            own = own / own.sum()
        weights[bucket] = own
    return weights


def score_texts(docs: DataFrame, held_out: Column, block_bytes: int = 1_000_000) -> DataFrame:
    """Log10 probability of every text under an interpolated model of the texts that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score``
    (add-one word model) and ``score``.  Null texts are empty: one end token.
    Documents are packed into blocks of tokens; each block asks for the counts
    of its distinct n-grams, range by range of the key space, so frequent
    n-grams cross the network once per block.  The counts found are stored by
    token, and both the weights and the scores are worked out from them.
    """
    bound_batches(docs.sparkSession)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chars = batch["text"].str.len().fillna(0)
            parts = max(1, round(chars.sum() / block_bytes))
            for _, rows in batch.groupby(chars.cumsum() * parts // (chars.sum() + 1)):
                hashes, sizes = _tokens(rows["text"].tolist())
                words, where = np.unique(hashes, return_inverse=True)
                yield pd.DataFrame({"block": [uuid.uuid4().int >> 65], "ids": [rows["doc_id"].tolist()],
                                    "held": [rows["held"].tolist()], "sizes": [sizes],
                                    "words": [_packed(words)], "tokens": [_packed(where)]})

    blocks = stored(docs.select(F.col("doc_id").cast("string"), F.coalesce(held_out, F.lit(False)).alias("held"), "text").mapInPandas(
        pack, "block long, ids array<string>, held array<boolean>, sizes array<long>, words binary, tokens binary"), "blocks")
    ranges = 1 + blocks.count() // 8

    def trained(held, sizes) -> np.ndarray:
        return np.repeat(~np.asarray(held, dtype=bool), np.asarray(sizes))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, held, sizes, words, tokens in batch.itertuples(index=False):
                keys, where = _keys(_unpacked(words)[_unpacked(tokens)])
                counts = np.bincount(where, np.tile(trained(held, sizes), 2), len(keys))
                parts = _ranges(keys, ranges)
                ends = np.cumsum([len(p) for p in parts])
                yield pd.DataFrame({"part": range(ranges), "block": block,
                                    "keys": [_packed(np.diff(p, prepend=np.uint64(0))) for p in parts],
                                    "counts": [_packed(c) for c in np.split(counts, ends[:-1])]})

    def total(group: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in group["keys"]]
        ends = np.cumsum([len(k) for k in keys])
        known, where = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(where, np.concatenate([_unpacked(c) for c in group["counts"]]), len(known)).astype(np.int64)
        words = sums[known % 2 == 0]
        answers = pd.DataFrame({"block": group["block"], "part": group["part"],
                                "totals": [_packed(t) for t in np.split(sums[where], ends[:-1])]})
        answers["tokens"], answers["words"] = 0, 0
        answers.loc[answers.index[0], ["tokens", "words"]] = int(words.sum()), int((words > 0).sum())
        return answers

    answers = stored(blocks.select("block", "held", "sizes", "words", "tokens")
                     .mapInPandas(ask, "part int, block long, keys binary, counts binary").groupBy("part")
                     .applyInPandas(total, "block long, part int, totals binary, tokens long, words long"), "counts")
    n, v = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, held, sizes, words, tokens, found in batch.itertuples(index=False):
                _, where = _keys(_unpacked(words)[_unpacked(tokens)])
                word, pair = np.split(np.concatenate([_unpacked(a["totals"]) for a in found])[where], 2)
                yield pd.DataFrame({"ids": [ids], "held": [held], "sizes": [sizes], "word": [_packed(word)], "pair": [_packed(pair)]})

    found = answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "totals"))).alias("found"))
    counted = stored(blocks.join(found, "block").select("ids", "held", "sizes", "words", "tokens", "found").mapInPandas(
        count, "ids array<string>, held array<boolean>, sizes array<long>, word binary, pair binary"), "token-counts")

    def counts(word: bytes, pair: bytes, sizes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of each token, of the one before it and of both together; an end token stands before the first."""
        own = _unpacked(word).astype(np.int64)
        return own, np.concatenate(([own[sizes[0] - 1]], own[:-1])), _unpacked(pair).astype(np.int64)

    def estimates(word, context, pair, less):
        bucket = np.log2(np.maximum(context - less, 0) + 1).astype(np.int64)
        return bucket, np.stack([np.full(len(word), 1 / (v + 1)), np.maximum(word - less, 0) / max(n - less, 1),
                                 np.maximum(pair - less, 0) / np.maximum(context - less, 1)], 1)

    def observe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for held, sizes, word, pair in batch.itertuples(index=False):
                learned = trained(held, sizes)
                bucket, p = estimates(*[c[learned] for c in counts(word, pair, sizes)], 1)
                levels = np.where(p > 0, np.round(4 * np.log10(np.maximum(p, 1e-30))), -999)
                rows = pd.DataFrame({"bucket": bucket, "l1": levels[:, 1], "l2": levels[:, 2]})
                yield rows.groupby(["bucket", "l1", "l2"]).size().reset_index(name="n")

    bins = counted.select("held", "sizes", "word", "pair").mapInPandas(
        observe, "bucket long, l1 double, l2 double, n long").groupBy("bucket", "l1", "l2").agg(F.sum("n").alias("n")).toPandas()
    for order in (1, 2):
        bins[f"p{order}"] = np.where(bins[f"l{order}"] > -999, 10 ** (bins[f"l{order}"] / 4), 0)
    bins["p0"] = 1 / (v + 1)
    weights = mixture_weights(bins)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, held, sizes, *found in batch.itertuples(index=False):
                word, context, pair = counts(*found, sizes)
                bucket, p = estimates(word, context, pair, 0)
                starts = np.cumsum(sizes) - sizes
                yield pd.DataFrame({
                    "doc_id": ids, "held_out": held, "n_tokens": sizes,
                    "n_known": np.add.reduceat((word > 0).astype(np.int64), starts), "train_tokens": n,
                    "base_score": np.add.reduceat(np.log10((word + 1) / (n + v + 1)), starts),
                    "score": np.add.reduceat(np.log10((p * weights[bucket]).sum(1)), starts)})

    out = counted.mapInPandas(
        score, "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return out.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))

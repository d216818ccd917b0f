"""Importance resampling: draw the documents whose words are distributed most like a target's.

Features are all single words and pairs of neighbouring words, hashed into
buckets by the CRC-32 of their text.  A bucket's gain is its log-odds between
target and corpus; a document's weight is the mean gain of its features, and
Gumbel noise on the weights makes the highest scores a weighted draw without
replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from chainframe.llm.text import stored

SLICE_BYTES = 4_000_000
_POLYNOMIAL = 0xEDB88320
# Lower-cases A-Z, keeps digits, letters and all bytes from 128 up, and turns every other byte into a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map on 32-bit values, given by its values on each of the four bytes."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _shift_tables() -> list[np.ndarray]:
    """Entry k moves a CRC-32 past 2^k zero bytes."""
    places = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    step = places.copy()
    for _ in range(8):
        step = (step >> 1) ^ ((step & 1) * np.uint32(_POLYNOMIAL))
    tables = [step]
    while len(tables) < 31:
        tables.append(_apply(tables[-1], _apply(tables[-1], places)))
    return tables


_SHIFTS = _shift_tables()


def followed_by(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts joined, from the CRC of each and the byte length of the second."""
    out = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        rows = np.nonzero(length >> k & 1)[0]
        out[rows] = _apply(_SHIFTS[k], out[rows])
    return out ^ second


def scan_payloads(docs: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 and length of every word of ``docs``, in order.

    The distinct words, bounded by a space on either side, form an
    Aho-Corasick dictionary with these two numbers as payload; one scan over
    the joined text emits the payload of each word where it stands.
    """
    distinct = list({word for words in docs for word in words})
    if not distinct:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, word in enumerate(distinct):
        automaton.add_word(f" {word.decode('latin-1')} ", i)
    automaton.make_automaton()
    text = b" " + b" ".join(word for words in docs for word in words) + b" "
    found = np.fromiter((i for _, i in automaton.iter(text.decode("latin-1"))), np.int64, sum(map(len, docs)))
    crc = np.fromiter(map(zlib.crc32, distinct), np.uint32, len(distinct))
    return crc[found], np.fromiter(map(len, distinct), np.int64, len(distinct))[found]


def feature_buckets(texts: list[str | None], buckets: int) -> list[tuple[int, np.ndarray]]:
    """Number of words of each text, and the buckets of all its words and neighbouring pairs."""
    docs = [(text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() for text in texts]
    crc, length = scan_payloads(docs)
    spaced = followed_by(crc, np.uint32(zlib.crc32(b" ")), np.ones(len(crc), np.int64))
    pairs = followed_by(spaced[:-1], crc[1:], length[1:]) % buckets
    single, out, at = crc % buckets, [], 0
    for words in docs:
        end = at + len(words)
        out.append((len(words), np.concatenate([single[at:end], pairs[at:max(end - 1, at)]]).astype(np.uint32)))
        at = end
    return out


def _slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    yield part


def document_features(docs: DataFrame, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and ``features`` (packed 32-bit buckets, or 16-bit ones where they fit) of every row."""
    width = np.uint16 if buckets <= 1 << 16 else np.uint32

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [f for part in _slices(list(batch["text"])) for f in feature_buckets(part, buckets)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [n for n, _ in found],
                                "features": [b.astype(width).tobytes() for _, b in found]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {id_type}, n_words long, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; every task sends at most one row per bucket."""
    width = np.uint16 if buckets <= 1 << 16 else np.uint32

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["features"]:
                total += np.bincount(np.frombuffer(packed, width), minlength=buckets)
        used = np.nonzero(total)[0]
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    sums = features.select("features").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-odds of each bucket between target and corpus, add-one smoothed and rounded down."""
    size = len(corpus)
    all_corpus, all_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise of a document, a thousand-fold and rounded down, fixed by ``seed`` and its id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def ranked_draw(scores: DataFrame, percent: int) -> DataFrame:
    """``rank`` (1, 2, ...) of the highest-scored ``percent`` of the eligible rows, ties to smaller ids; null for the others.

    Scores are whole numbers in a narrow range, so a small table of counts per
    score gives where each score's ranks start, and only rows of equal score
    are sorted together; the noise spreads even equal texts over many scores.
    """
    levels = scores.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    total = levels.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    above = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    starts = levels.select("score", F.lit(True).alias("eligible"), F.coalesce(above, F.lit(0)).alias("above"))
    place = F.row_number().over(Window.partitionBy("score", "eligible").orderBy(F.col("doc_id").asc_nulls_last()))
    drawn = starts.where(F.col("above") < total * percent // 100)
    ranked = (scores.join(F.broadcast(drawn), ["score", "eligible"]).withColumn("rank", F.col("above") + place))
    rest = scores.join(F.broadcast(drawn), ["score", "eligible"], "left_anti")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= total * percent // 100, F.col("rank"))).drop("above")
            .unionByName(rest.withColumn("rank", F.lit(None).cast("long"))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, buckets: int = 10_000,
             min_words: int = 20) -> DataFrame:
    """Weight, score and rank of every document for a draw that resembles the texts of ``target``.

    ``docs(doc_id, text)`` and ``target(text)`` may have more columns; they are
    not read.  Of the documents with at least ``min_words`` words, the
    ``percent`` with the highest scores are drawn and ranked; ``rank`` is null
    for the others.  A null or wordless text has no features, weight 0 and is
    never drawn.  Repeated rows count, and are scored, one by one; with an
    empty target all gains compare with a uniform one.  Texts are scanned once,
    whole; counting and scoring read the stored buckets.
    """
    features = stored(document_features(docs, buckets), "resample-features")
    wanted = document_features(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    width = np.uint16 if buckets <= 1 << 16 else np.uint32

    @F.pandas_udf("long")
    def weight(packed: pd.Series) -> pd.Series:
        rows = (np.frombuffer(p, width) for p in packed)
        return pd.Series([int(gains[r].sum()) // len(r) if len(r) else 0 for r in rows], dtype="int64")

    weighed = features.select("doc_id", (F.greatest(F.col("n_words") * 2 - 1, F.lit(0))).alias("n_features"),
                              (F.col("n_words") >= min_words).alias("eligible"), weight("features").alias("weight"))
    scores = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "resample-scores")
    return ranked_draw(scores, percent).select("doc_id", "n_features", "weight", "score", "rank")

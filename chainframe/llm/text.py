"""Helpers shared by the corpus operators: word hashes, row keys and stored intermediate tables."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chainframe.session import work_dir

_MIX = np.uint64(0x9E3779B97F4A7C15)
_CACHE_WORDS = 100_000
_cache: dict[bytes, int] = {}
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One stable 64-bit hash per word; frequent words are hashed once per worker."""
    if len(_cache) > _CACHE_WORDS:
        _cache.clear()
    out = np.empty(len(words), dtype=np.uint64)
    for i, word in enumerate(words):
        value = _cache.get(word)
        if value is None:
            value = _cache[word] = xxhash.xxh64_intdigest(word)
        out[i] = value
    return out


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Polynomial (Karp-Rabin) hash of every run of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _MIX
        out += hashes[k:k + n]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def row_key(*columns: str) -> Column:
    """A hash naming a row by its contents: rows with equal contents share it, so any verdict on them too."""
    return F.xxhash64(*[F.struct(F.col(c), F.col(c).isNull()) for c in columns])


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in batches of about 4 MB, unless it has a limit of its own.

    Spark counts 10,000 rows to a batch, however long their texts are, and
    holds several copies of it on both sides.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, so that later steps never recompute it.

    Spark deletes the shuffle files of the write once it is done: nothing reads them again.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def table(spark, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")

"""Quality rules: word and line statistics of each document, and line frequency across the documents of a host."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from chainframe.llm.text import bound_batches, row_key, stored, window_hashes, word_hashes

_SYMBOLS = b"#*$%&|<>"
_DIGITS = re.compile(rb"[0-9]+")
_SALTS = 32
_SPACES = {c: " " for c in range(9, 14)}

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "lines array<struct<line: long, words: long>>")


def _line_name(parts: list[bytes]) -> bytes:
    return _DIGITS.sub(b"0", b" ".join(parts).lower())


def measure(text: str | None) -> tuple:
    """The statistics of one text, and its distinct normalised lines with the words each takes up."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    windows = window_hashes(word_hashes(words), 3)
    repeated = np.zeros(n + 3, dtype=np.int64)
    if len(windows):
        _, where, counts = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[where] > 1)
        repeated[starts] += 1
        repeated[starts + 3] -= 1
    seen, copies, lines = set(), 0, {}
    for line in data.split(b"\n"):
        parts = line.split()
        if not parts:
            continue
        copies += line in seen
        seen.add(line)
        name = _line_name(parts)
        lines[name] = lines.get(name, 0) + len(parts)
    hashes = word_hashes(list(lines)).view(np.int64).tolist()
    return (n, sum(len(w) for w in text.translate(_SPACES).split(" ")),
            len(data) - len(data.translate(None, _SYMBOLS)), copies, int((np.cumsum(repeated) > 0).sum()),
            [{"line": h, "words": w} for h, w in zip(hashes, lines.values())])


def without_lines(text: str, names: set[int]) -> str:
    """The text without the lines whose normalised form has one of these hashes."""
    lines = text.split("\n")
    hashes = word_hashes([_line_name(line.encode("utf-8", "replace").split()) for line in lines]).view(np.int64).tolist()
    return "\n".join(line for line, h in zip(lines, hashes) if h not in names)


def quality_rules(docs: DataFrame, host: str = "source", max_documents: int = 100, min_left: float = 0.5,
                  min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Every document without its boilerplate lines, with its ``row_key``, the measures, ``base_failed`` and ``kept``.

    All columns of ``docs`` stay; ``text`` lacks the boilerplate, and the
    measures are those of the text as it came.

    A line (lower-cased, spaces merged, numbers made equal) is boilerplate when
    more than ``max_documents`` different documents of one host carry it.
    Exact copies of a text are one document here, so a page copied a thousand
    times is left to deduplication; texts that differ anywhere count each.
    Without its boilerplate lines a document must keep ``min_left`` of its words.

    Null texts are empty and fail; a null host is a host of its own; repeated
    rows get equal verdicts.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"])

    measured = stored(docs.select(F.col(host).alias("host"), row_key("doc_id", "text", host).alias("row_key"),
                                  F.xxhash64("text").alias("signature"), measures("text").alias("m"))
                      .select("host", "row_key", "signature", "m.*").dropDuplicates(["row_key"]), "measures")
    hosted = measured.withColumn("host", F.xxhash64(F.coalesce("host", F.lit("")), F.col("host").isNull()))
    lines = hosted.select("row_key", "host", F.explode("lines").alias("l")).select("row_key", "host", "l.*")
    common = (hosted.select("host", "signature", "lines").dropDuplicates(["host", "signature"])
              .select("host", F.explode("lines.line").alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("documents"))
              .where(F.col("documents") > max_documents)
              .select("host", "line", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")))
    removed = (lines.withColumn("salt", F.pmod("row_key", F.lit(_SALTS)).cast("int"))
               .join(common, ["host", "line", "salt"], "left_semi")
               .groupBy("row_key").agg(F.sum("words").alias("n_removed_words"), F.collect_list("line").alias("boilerplate")))

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, names: pd.Series) -> pd.Series:
        return pd.Series([None if n is None else without_lines(t, set(n)) for t, n in zip(texts, names)], dtype=object)

    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    verdicts = (measured.drop("lines", "signature", "host").join(removed, "row_key", "left")
                .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
                .withColumn("lines_removed", F.coalesce(F.array_size("boilerplate"), F.lit(0)).cast("long"))
                .withColumn("base_failed", failed)
                .withColumn("kept", ~failed & (F.col("n_words") - F.col("n_removed_words") >= min_left * F.col("n_words"))))
    affected = F.when(F.col("boilerplate").isNotNull(), F.col("text"))
    return (docs.withColumn("row_key", row_key("doc_id", "text", host)).join(verdicts, "row_key")
            .withColumn("text", F.coalesce(cleaned(affected, "boilerplate"), "text")).drop("boilerplate"))

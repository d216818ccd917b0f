"""Toxic passages: maximum-scoring segments over token log-odds, calibrated to a probability."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from chainframe.llm.text import stored

_WORD = re.compile(r"[^\W_]+")
STEM = 4
NEUTRAL = -0.1


def maximal_segments(scores: list[tuple[int, float]], neutral: float = NEUTRAL) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, end, score)`` in one pass.

    ``scores`` holds the positions with evidence; every other token costs
    ``neutral``.  A segment joins the ones before it as long as the whole
    scores more than each part.
    """
    kept: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, 0
    for at, score in scores:
        low = total + neutral * (at - last)
        total, last = low + score, at + 1
        if score <= 0:
            continue
        start, left, right, k = at, low, total, len(kept) - 1
        while True:
            # The last entry names the nearest earlier segment that starts lower: those between need no look.
            while k >= 0 and kept[k][2] >= left:
                k = kept[k][4]
            if k < 0 or kept[k][3] >= right:
                break
            start, _, left, _, before = kept[k]
            del kept[k:]
            k = before
        kept.append((start, at + 1, left, right, k))
    return [(a, b, right - left) for a, b, left, right, _ in kept]


def evidence(text: str | None, weights: dict[str, float]) -> tuple[float, list[tuple[int, int, float]]]:
    """Extreme-value evidence of a text and its segments.

    Scores are log-likelihood ratios, so chance segments of score S turn up
    about ``n * exp(-S)`` times in n tokens; the evidence is the log of the
    inverse of that number, summed over all segments.
    """
    words = _WORD.findall((text or "").lower())
    found = [(i, s) for i, w in enumerate(words)
             if (s := weights.get(w) or weights.get(w[:STEM] + "*"))]
    segments = maximal_segments(found)
    if not segments:
        return -float(np.log(len(words) + 1)) - 1, []
    return float(np.logaddexp.reduce([s for _, _, s in segments]) - np.log(len(words) + 1)), segments


def learn_weights(docs: DataFrame, labels: DataFrame, prior: float = 200.0, least_z: float = 3.0, least_odds: float = 1.5,
                  max_weights: int = 100_000) -> dict[str, float]:
    """Log-odds of words and word stems between toxic and clean texts of ``docs``, as ``labels(doc_id, toxic)`` marks them.

    Counts are documents that hold the word, each text once, smoothed by a
    Dirichlet prior with the overall frequencies.  Only clearly toxic entries
    are kept, at most ``max_weights`` of them, the surest first.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(_WORD.findall((text or "").lower()))
                # The empty word, which no text holds, counts the texts.
                sums[int(toxic)].update(words | {w[:STEM] + "*" for w in words if len(w) > STEM} | {""})
            yield pd.DataFrame([(w, sums[1][w], sums[0][w]) for w in sums[0].keys() | sums[1].keys()],
                               columns=["word", "toxic", "clean"])

    # Labels find their texts by a digest, so that each text moves once, to its copies.
    texts = docs.select("doc_id", "text", F.coalesce(F.md5("text"), F.lit("")).alias("digest"))
    marks = texts.join(labels, "doc_id").groupBy("digest").agg(F.max("toxic").alias("toxic"))
    distinct = (texts.select("digest", "text").join(marks.hint("merge"), "digest")
                .groupBy("digest").agg(F.first("text").alias("text"), F.first("toxic").alias("toxic")))
    counts = stored(distinct.mapInPandas(count, "word string, toxic long, clean long").groupBy("word")
                    .agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")).where("a >= 3 or word = ''"), "toxic_words")
    sizes = counts.where("word = ''").first()
    if not sizes or not sizes["a"] or not sizes["b"]:
        return {}
    bad, good = sizes["a"], sizes["b"]
    counts = counts.where("word != ''")
    alpha = prior * (F.col("a") + F.col("b")) / (bad + good)
    a, b = F.col("a") + alpha, F.col("b") + alpha
    odds = F.log(a / (bad + prior - a)) - F.log(b / (good + prior - b))
    rows = (counts.where((a < bad + prior) & (b < good + prior)).select("word", odds.alias("odds"), (odds / F.sqrt(1 / a + 1 / b)).alias("z"))
            .where((F.col("z") >= least_z) & (F.col("odds") >= least_odds)).orderBy(F.desc("z"), "word").limit(max_weights).collect())
    return {r["word"]: r["odds"] for r in rows}


def calibrate(bins: list[tuple[float, int, int]], steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of a logistic curve through ``(evidence, toxic, clean)`` counts, by Newton steps."""
    if not bins:
        return -3.0, 1.0
    x, toxic, clean = np.array(bins, dtype=float).T
    design, n, fit = np.stack([np.ones_like(x), x], 1), toxic + clean, np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        slope = design.T @ (toxic - n * p) - 0.1 * fit
        fit = fit + np.clip(np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope), -2, 2)
    return float(fit[0]), float(fit[1])


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, segments`` of every document, learning from all documents in ``labels(doc_id, toxic)``.

    Null texts are empty and score as texts without evidence; null labels are
    passed over; without labels of both kinds every text gets the same low score.
    """
    labels = labels.where("toxic in (0, 1)")
    weights = docs.sparkSession.sparkContext.broadcast(learn_weights(docs, labels))

    @F.pandas_udf("found double, segments array<struct<start: int, end: int, score: double>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found, segments = evidence(text, weights.value)
            rows.append((min(found, 15.0), [{"start": a, "end": b, "score": s} for a, b, s in segments]))
        return pd.DataFrame(rows, columns=["found", "segments"])

    judged = stored(docs.select("doc_id", judge("text").alias("e")).select("doc_id", "e.*"), "toxic_evidence")
    bins = judged.join(labels, "doc_id").groupBy((F.bround(2 * F.col("found")) / 2).alias("bin")).agg(
        F.sum("toxic"), F.sum(1 - F.col("toxic"))).orderBy("bin").collect()
    base, slope = calibrate([tuple(r) for r in bins])
    logit = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), base + slope * F.col("found")))
    return judged.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"), "segments")

"""Whitening of embeddings: principal components by repeated, shifted Cholesky QR over distributed Gram matrices.

The rows never meet in one place.  Each pass sums the small Gram matrix of the
rows, seen through the triangular factor found so far; its Cholesky factor
makes them more nearly orthogonal.  The composed factor R has the singular
values and right singular vectors of the whole centred matrix, at full
precision, which a single Gram matrix would lose by squaring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from chainframe.llm.text import stored

EPS = np.finfo(float).eps
PASSES = 4


def finite_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has entries and none that is null, infinite or undefined."""
    def broken(c: Column) -> Column:
        return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))

    return vectors.where((F.size(column) > 0) & ~F.coalesce(F.exists(column, broken), F.lit(True)))


def matrix(column: pd.Series, dtype=float) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(dtype) if len(column) else np.empty((0, 0), dtype)


def gram(vectors: DataFrame, size: int, rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of XᵀX over all vectors, X being ``rows`` of a batch; tasks send one matrix each."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                x = rows(matrix(batch.iloc[:, 0]))
                total += x.T @ x
        at = np.indices(total.shape)
        yield pd.DataFrame({"i": at[0].ravel(), "j": at[1].ravel(), "v": total.ravel()})

    out = np.zeros((size, size))
    for row in vectors.mapInPandas(add, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        out[row["i"], row["j"]] = row["v"]
    return (out + out.T) / 2


def triangular_factor(vectors: DataFrame, mean: np.ndarray, count: int) -> np.ndarray:
    """R of the QR factorisation of the centred vectors.

    The first pass shifts the Gram matrix, which keeps its factorisation
    stable whatever the condition; later passes repair what the shift bent,
    until the rows are orthogonal.  Directions whose variance is lost in
    rounding stay as they are in between and are void in the result.
    """
    size = len(mean)
    g = gram(vectors, size, lambda x: x - mean)
    if not (trace := np.trace(g)):
        return g
    shift = 11 * (count * size + size * (size + 1)) * EPS * trace
    factor = np.linalg.cholesky(g + shift * np.eye(size)).T
    for _ in range(PASSES):
        seen_through = factor
        g = gram(vectors, size, lambda x: np.linalg.solve(seen_through.T, (x - mean).T).T)
        values, directions = np.linalg.eigh(g)
        void = values < EPS * trace / shift
        full = g + directions[:, void] @ directions[:, void].T
        if np.abs(full - np.eye(size)).max() < 1e-8:
            break
        factor = np.linalg.cholesky(full).T @ factor
    return (directions * np.sqrt(np.where(void, 0, values))) @ directions.T @ seen_through


@dataclass
class Whitening:
    """Components of the fitted vectors: ``axes`` (one per row), ``variances`` falling, their shares of the whole."""

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - np.array(self.sums, float) / self.count) @ self.axes.T / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Fit on each distinct whole-number vector of ``column`` once; None without vectors.

    Components without variance are left out.  ``identity_error`` is the
    largest entry of the whitened vectors' covariance minus the identity,
    taken in a pass of its own.
    """
    distinct = stored(vectors.select(column).distinct(), "whitening-vectors")
    places = distinct.select(F.posexplode(column).alias("i", "x")).groupBy("i").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).orderBy("i").collect()
    if not places:
        return None
    count, sums = places[0]["n"], [int(p["s"]) for p in places]
    if any(p["n"] != count for p in places):
        raise ValueError("vectors differ in length")
    mean = np.array(sums, float) / count
    _, singular, axes = np.linalg.svd(triangular_factor(distinct, mean, count))
    variances = singular ** 2 / count
    used = int((variances > variances.sum() * EPS * len(mean)).sum())
    kept = min(components, used)
    fit = Whitening(count, sums, axes[:kept], variances[:kept], variances[:kept] / max(variances.sum(), EPS), 0.0)
    if kept:
        fit.identity_error = float(np.abs(gram(distinct, kept, fit.apply) / count - np.eye(kept)).max())
    return fit


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Each vector's first whitened components, one row each, with how far the vector lies from the mean.

    ``vectors(vec_id, embedding)`` may have more columns; they are not read.
    Entries are rounded down to whole steps of 1/``scale``, so that the mean and
    ``deviation`` (the sum over dimensions of (n·x - S)², for n fitted vectors
    with sums S) are exact.  Vectors that are null, empty or hold a null, infinite or
    undefined entry are left out.  Repeated vectors count once in the fit but
    each get their rows; the fit does not depend on ids.  Components without
    variance do not exist, so equal vectors alone, or none, give no rows.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    rows = finite_vectors(vectors.select("vec_id", "embedding")).select("vec_id", steps.alias("x"))
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    fit = fit_whitening(rows, "x", components)
    if fit is None or not len(fit.axes):
        return vectors.sparkSession.createDataFrame([], schema)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k, sums = len(fit.axes), np.array(fit.sums)
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch["x"], np.int64)
            if ((fit.count * x.astype(float) - sums) ** 2).sum(axis=1).max() >= 2.0 ** 63:
                raise OverflowError("a deviation does not fit 64 bits: use a smaller scale")
            away = ((fit.count * x - sums) ** 2).sum(axis=1)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].repeat(k).to_numpy(), "component": np.tile(np.arange(1, k + 1), len(batch)), "n": fit.count,
                "deviation": away.repeat(k), "whitened": fit.apply(x).ravel(), "explained": np.tile(fit.explained, len(batch)),
                "identity_error": fit.identity_error})

    return rows.mapInPandas(project, schema)

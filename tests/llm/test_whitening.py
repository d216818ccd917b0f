"""Whitened components against a direct eigendecomposition of the covariance."""

import numpy as np
import pytest

from chainframe.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 1) for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("spread", [1.0, 1e-3])
def test_components_equal_the_eigenvectors(spark, spread):
    rnd = np.random.default_rng(3)
    mixed = rnd.normal(size=(400, 6)) @ np.diag([9, 5, 3, 2, spread, 0]) @ np.linalg.qr(rnd.normal(size=(6, 6)))[0] + 40
    vectors = [v.tolist() for v in mixed.astype(np.float32)]
    vectors += vectors[:30] + [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    x = {i: [int(np.floor(256 * np.float64(np.float32(c)))) for c in v] for i, v in enumerate(vectors[:430])}
    fit = np.array(sorted({tuple(v) for v in x.values()}), float)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    got = {(r.vec_id, r.component): r for r in whiten(frame(spark, vectors)).collect()}
    assert len(got) == 430 * 4
    sums, n = [int(s) for s in fit.sum(axis=0)], len(fit)
    signs = np.sign([got[0, k + 1].whitened * ((np.array(x[0]) - fit.mean(axis=0)) @ axes[:, k]) for k in range(4)])
    for (i, k), row in got.items():
        want = signs[k - 1] * ((np.array(x[i]) - fit.mean(axis=0)) @ axes[:, k - 1]) / np.sqrt(values[k - 1])
        assert row.whitened == pytest.approx(want, abs=1e-9)
        assert row.n == n and row.deviation == sum((n * c - s) ** 2 for c, s in zip(x[i], sums))
        assert row.explained == pytest.approx(values[k - 1] / values.sum(), rel=1e-9) and row.identity_error < 1e-9


def test_flat_dimensions_and_few_vectors(spark):
    # All vectors lie on one line: there is one component, whatever is asked for.
    rows = whiten(frame(spark, [[1.0, 0.5, 2.0], [3.0, 0.5, 4.0], [2.0, 0.5, 3.0], [2.0, 0.5, 3.0]])).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(0, 1), (1, 1), (2, 1), (3, 1)]
    assert rows[0].identity_error < 1e-9 and rows[0].explained == pytest.approx(1)
    assert whiten(frame(spark, [[1.0, 2.0]] * 3)).collect() == []
    assert whiten(frame(spark, [None, []])).collect() == [] and whiten(frame(spark, [])).collect() == []

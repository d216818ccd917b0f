"""Linked vectors against all pairs by brute force."""

import numpy as np
import pytest

from chainframe.llm import vector_links
from chainframe.llm.vector_links import vector_groups

SCHEMA = "vec_id long, embedding array<float>, n int, copies string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "clash") for i, v in vectors], SCHEMA)


def by_brute_force(vectors, cosine=0.9):
    good = {i: np.array(v, float) for i, v in vectors if v and all(c is not None and np.isfinite(c) for c in v) and any(v)}
    ids = sorted(good)
    x = np.array([good[i] for i in ids])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= cosine
    np.fill_diagonal(near, False)
    root = np.array(ids)
    for _ in ids:
        low = np.minimum(root, np.where(near, root, 1 << 60).min(axis=1))
        if (low == root).all():
            break
        root = low
    out = {i: (0, i, True) for i, _ in vectors}
    return out | {i: (int(n), int(r), i == r) for i, n, r in zip(ids, near.sum(axis=1), root)}


@pytest.mark.parametrize("rows_per_range, tile", [(vector_links.ROWS_PER_RANGE, vector_links.TILE), (90, (16, 40))])
@pytest.mark.parametrize("size", [40, 5])
def test_groups_equal_all_pairs(spark, monkeypatch, rows_per_range, tile, size):
    monkeypatch.setattr(vector_links, "ROWS_PER_RANGE", rows_per_range)
    monkeypatch.setattr(vector_links, "TILE", tile)
    rnd = np.random.default_rng(size)
    centres = rnd.normal(size=(60, size)) * np.linspace(3, 0.2, size)
    # Clusters of every tightness, so that many cosines lie just above and just below the limit; some vectors repeat.
    x = (centres[rnd.integers(0, 60, 500)] + rnd.normal(size=(500, size)) * rnd.uniform(0.05, 1, (500, 1)))
    x *= rnd.uniform(0.1, 9, (500, 1))
    vectors = [v.tolist() for v in x.astype(np.float32)]
    vectors += vectors[:20] + vectors[:5] * 9 + [None, [], [0.0] * size, [None] + [1.0] * (size - 1), [float("nan")] * size]
    vectors = list(zip(rnd.permutation(len(vectors)).tolist(), vectors))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_groups(frame(spark, vectors)).collect()}
    want = by_brute_force(vectors)
    assert got == want
    assert sum(n > 0 for n, *_ in want.values()) > 100


def test_without_usable_vectors_nothing_is_linked(spark):
    assert [tuple(r) for r in vector_groups(frame(spark, [(3, None)])).collect()] == [(3, 0, 3, True)]
    assert vector_groups(frame(spark, [])).collect() == []

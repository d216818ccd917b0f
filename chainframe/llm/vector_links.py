"""Near-duplicate vectors: all links of at least a given cosine, by a pigeonhole join over subspaces.

Two unit vectors with cosine c are sqrt(2 - 2c) apart.  Their rotated
coordinates are split into blocks of few dimensions, and the squared distance
allowed in all is shared out in proportion to the dimensions: a pair within
the whole budget is within the share of at least one block.  So each block is
joined on its own under its share, and the union of what the blocks find is
checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from chainframe.llm.components import connected_components
from chainframe.llm.text import stored
from chainframe.llm.whitening import finite_vectors, gram, matrix

BLOCK_DIMENSIONS = 16
ROWS_PER_RANGE = 32_768
STEPS = 1024
TILE = (1024, 4096)
_LAST = np.iinfo(np.int64).max


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


@dataclass
class Subspaces:
    """The rotation, the blocks of its axes, and each block's share of the squared distance.

    Coordinates are rounded to whole steps of 1/1024, whose products single
    precision still adds up exactly.  All tasks therefore agree on which
    blocks find a pair; the budget is widened by what rounding can add.
    """

    axes: np.ndarray
    blocks: list[np.ndarray]
    budgets: list[int]

    @classmethod
    def fit(cls, moments: np.ndarray, cosine: float) -> "Subspaces":
        size = len(moments)
        axes = np.linalg.eigh(moments)[1][:, ::-1]
        count = -(-size // BLOCK_DIMENSIONS)
        blocks = [np.arange(b, size, count) for b in range(count)]
        whole = (STEPS * np.sqrt(2 - 2 * cosine) + np.sqrt(size) + 1) ** 2
        return cls(axes, blocks, [int(whole * len(b) / size) for b in blocks])

    def coordinates(self, x: np.ndarray) -> np.ndarray:
        return np.rint(unit(x) @ self.axes * STEPS).astype(np.int16)

    def within(self, b: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pairs are within the share of block ``b``."""
        left, right = (side[:, self.blocks[b]].astype(np.float32) for side in (left, right))
        lengths = [(side * side).sum(axis=1) for side in (left, right)]
        return (2 * left) @ right.T >= lengths[0][:, None] + (lengths[1] - self.budgets[b])


def local_roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column of a link matrix can reach inside it."""
    while True:
        low_right = np.minimum(right, np.where(linked, left[:, None], _LAST).min(axis=0))
        low_left = np.minimum(left, np.where(linked, low_right, _LAST).min(axis=1))
        if (low_left == left).all() and (low_right == right).all():
            return left, right
        left, right = low_left, low_right


def join_ranges(spaces: Subspaces, cosine: float, b: int, left: pd.DataFrame, right: pd.DataFrame, same: bool) -> pd.DataFrame:
    """Links between two ranges that block ``b`` is the first to find.

    Returns ``(u, v, n)`` rows: ``n`` counts the vectors linked to ``u``, and
    ``v`` is a smaller id in its component, null on rows that only count.
    """
    def unpack(side: pd.DataFrame):
        q = np.frombuffer(b"".join(side["q"]), np.int16).reshape(len(side), -1)
        return side["id"].to_numpy(), side["copies"].to_numpy(), q, unit(np.frombuffer(b"".join(side["v"])).reshape(len(side), -1))

    (id_l, copies_l, q_l, v_l), (id_r, copies_r, q_r, v_r) = unpack(left), unpack(right)
    links_l, links_r, edges = np.zeros(len(id_l), np.int64), np.zeros(len(id_r), np.int64), []
    for i in range(0, len(id_l), TILE[0]):
        for j in range(i // TILE[1] * TILE[1] if same else 0, len(id_r), TILE[1]):
            near = spaces.within(b, q_l[i:i + TILE[0]], q_r[j:j + TILE[1]])
            if same:
                near &= np.arange(i, i + near.shape[0])[:, None] < np.arange(j, j + near.shape[1])
            rows, columns = np.nonzero(near.any(axis=1))[0], np.nonzero(near.any(axis=0))[0]
            if not len(rows):
                continue
            linked = near[np.ix_(rows, columns)]
            rows, columns = rows + i, columns + j
            linked &= v_l[rows] @ v_r[columns].T >= cosine
            for earlier in range(b):
                linked &= ~spaces.within(earlier, q_l[rows], q_r[columns])
            links_l[rows] += linked @ copies_r[columns]
            links_r[columns] += copies_l[rows] @ linked
            ids = np.concatenate([id_l[rows], id_r[columns]])
            roots = np.concatenate(local_roots(linked, id_l[rows], id_r[columns]))
            edges.append(pd.DataFrame({"u": ids, "v": roots})[ids != roots])
    counts = pd.DataFrame({"u": np.concatenate([id_l, id_r]), "n": np.concatenate([links_l, links_r])})
    counts["v"] = pd.array([None] * len(counts), "Int64")
    pairs = pd.concat(edges).drop_duplicates().assign(n=0).astype({"v": "Int64"}) if edges else counts[:0]
    return pd.concat([counts[counts["n"] > 0], pairs])[["u", "v", "n"]]


def class_links(classes: DataFrame, size: int, count: int, cosine: float) -> DataFrame:
    """``(u, v, n)`` rows as of :func:`join_ranges` over all pairs of ``classes(id, copies, embedding)``.

    In each block the vectors are ordered along its widest axis and cut into
    ranges of about equal size; only ranges that come near enough to each
    other meet.  A hash of the id breaks ties, so equal coordinates spread
    over ranges, too.
    """
    spaces = Subspaces.fit(gram(classes.select("embedding"), size, unit), cosine)
    leads = [int(block[0]) for block in spaces.blocks]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["embedding"])
            q = spaces.coordinates(x) if len(x) else np.empty((0, size), np.int16)
            yield pd.DataFrame({"id": batch["id"], "copies": batch["copies"], "q": [r.tobytes() for r in q],
                                "v": [r.tobytes() for r in x],
                                "at": list(q[:, leads] + batch["spread"].to_numpy()[:, None]) if len(x) else []})

    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
    points = stored(classes.withColumn("spread", spread).mapInPandas(
        place, "id long, copies long, q binary, v binary, at array<double>"), "vector-points")
    ranges = -(-count // ROWS_PER_RANGE)
    cuts = [np.empty(0)] * len(leads)
    if ranges > 1:
        shares = [i / ranges for i in range(1, ranges)]
        cuts = [np.array(c) for c in points.agg(*[
            F.percentile_approx(F.col("at")[b], shares, max(10_000, 20 * ranges)).alias(f"c{b}") for b in range(len(leads))]).first()]

    @F.pandas_udf("array<struct<block:int,own:int,first:int,second:int>>")
    def meetings(at: pd.Series) -> pd.Series:
        """The pairs of ranges that a vector takes part in, over all blocks."""
        at, spans = np.stack(at.to_numpy()), []
        for b, cut in enumerate(cuts):
            reach = np.sqrt(spaces.budgets[b]) + 1
            own = np.searchsorted(cut, at[:, b], "right")
            low, high = np.append(-np.inf, cut), np.append(cut, np.inf)
            spans.append((own, np.searchsorted(cut, low[own] - reach, "left"), np.searchsorted(cut, high[own] + reach, "right")))
        return pd.Series([[{"block": b, "own": int(own[r]), "first": min(int(own[r]), o), "second": max(int(own[r]), o)}
                           for b, (own, first, last) in enumerate(spans) for o in range(first[r], last[r] + 1)] for r in range(len(at))])

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block, first, second = key
        left = rows[rows["own"] == first].sort_values("id")
        right = left if first == second else rows[rows["own"] == second].sort_values("id")
        return join_ranges(spaces, cosine, block, left, right, first == second)

    met = points.select("id", "copies", "q", "v", F.explode(meetings("at")).alias("m")).select("id", "copies", "q", "v", "m.*")
    return met.groupBy("block", "first", "second").applyInPandas(meet, "u long, v long, n long")


def vector_groups(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Number of links and component of every vector; ``kept`` marks one vector of each component.

    ``vectors(vec_id, embedding)`` may have more columns; they are not read,
    and ids are whole numbers.  Two vectors are linked when their cosine, in
    double precision, is at least ``cosine``.  A component goes by its smallest
    id.  Equal vectors are joined once and counted as often as they occur.
    Vectors that are null, empty or zero, hold a null, infinite or undefined
    entry, or have no id, link with nothing.  An empty table gives no rows.
    All others must have equal length.
    """
    rows = vectors.select("vec_id", "embedding")
    usable = finite_vectors(rows).where(F.col("vec_id").isNotNull() & F.exists("embedding", lambda c: c != 0))
    digest = [F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2")]
    keyed = usable.select("vec_id", "embedding", *digest)
    classes = stored(keyed.groupBy("k1", "k2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"),
                                                   F.first("embedding").alias("embedding")), "vector-classes")
    shape = classes.agg(F.count("*").alias("count"), F.max(F.size("embedding")).alias("size")).first()
    if not shape["count"]:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(class_links(classes.select("id", "copies", "embedding"), shape["size"], shape["count"], cosine), "vector-links")
    links = found.groupBy("u").agg(F.sum("n").alias("n"))
    roots = connected_components(found.where("v IS NOT NULL").select("u", "v"))
    verdicts = (classes.drop("embedding").join(links.withColumnRenamed("u", "id"), "id", "left")
                .join(roots.withColumnRenamed("node", "id"), "id", "left")
                .select("k1", "k2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("root", "id").alias("root")))
    linked = keyed.select("vec_id", "k1", "k2").join(verdicts, ["k1", "k2"])
    alone = rows.join(linked.select("vec_id"), "vec_id", "left_anti")
    return linked.select("vec_id", F.col("n").alias("n_links"), F.col("root").alias("component_id"),
                         (F.col("vec_id") == F.col("root")).alias("kept")).unionByName(
        alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")))

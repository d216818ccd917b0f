"""Benchmark decontamination by greedy string tiling over shared-token seeds."""


import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from chainframe.llm.text import window_hashes, word_hashes

_WORD = re.compile(r"\w+")
LEAKS = "array<struct<item_id: long, coverage: double, tiles: int, longest: int>>"
BLOCK_CHARS = 32_000_000


def tokens(text: str | None) -> np.ndarray:
    return word_hashes([w.encode("utf-8", "replace") for w in _WORD.findall((text or "").lower())])


def greedy_tiles(pairs: list[tuple[int, int]], min_match: int) -> list[int]:
    """Lengths of the non-overlapping tiles that an item and a text share, longest first.

    ``pairs`` are the places (in the item, in the text) where ``min_match``
    tokens agree; neighbours on a diagonal form one match.  The longest match
    is marked first, the earliest one on ties.  Of a match that marked tokens
    cut, the free parts of at least ``min_match`` tokens wait for their turn.
    """
    at = np.array(pairs)
    at = at[np.lexsort((at[:, 0], at[:, 1] - at[:, 0]))]
    first = np.flatnonzero(np.append(True, (np.diff(at, axis=0) != 1).any(axis=1)))
    lengths = np.diff(np.append(first, len(at))) + min_match - 1
    waiting = [(-n, i, j) for n, (i, j) in zip(lengths.tolist(), at[first].tolist())]
    heapq.heapify(waiting)
    in_item, in_doc = (np.zeros(size + min_match, dtype=bool) for size in at.max(axis=0))
    tiles = []
    while waiting:
        n, i, j = heapq.heappop(waiting)
        marked = in_item[i:i - n] | in_doc[j:j - n]
        if not marked.any():
            in_item[i:i - n] = in_doc[j:j - n] = True
            tiles.append(-n)
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([True], marked, [True])))).tolist()
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= min_match:
                heapq.heappush(waiting, (start - end, i + start, j + start))
    return tiles


def _matcher(items: list[tuple[int, str]], min_match: int, min_coverage: float):
    names = [item_id for item_id, _ in items]
    tests = [tokens(text) for _, text in items]
    sizes = [min(min_match, len(t)) for t in tests]
    found = defaultdict(list)
    for k, (test, size) in enumerate(zip(tests, sizes)):
        for i, h in enumerate(window_hashes(test, size).tolist() if size else []):
            found[size, h].append((k, i))
    seeds = {size: np.array(sorted(h for s, h in found if s == size), dtype=np.uint64)
             for size in {s for s, _ in found}}

    def leaks(text: str | None) -> list[dict]:
        doc = tokens(text)
        pairs = defaultdict(list)
        for size, known in seeds.items():
            windows = window_hashes(doc, size)
            at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
            for j in np.flatnonzero(known[at] == windows).tolist():
                for k, i in found[size, int(windows[j])]:
                    pairs[k].append((i, j))
        out = []
        for k, places in pairs.items():
            if len({i + d for i, _ in places for d in range(sizes[k])}) < min_coverage * len(tests[k]):
                continue
            tiles = greedy_tiles(places, sizes[k])
            coverage = sum(tiles) / len(tests[k])
            if coverage >= min_coverage:
                out.append({"item_id": names[k], "coverage": coverage, "tiles": len(tiles), "longest": max(tiles)})
        return sorted(out, key=lambda x: (x["item_id"] is None, x["item_id"] or 0))

    return leaks


def _match_block(shared: Broadcast, min_match: int, min_coverage: float):
    @F.pandas_udf(LEAKS)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        leaks = _matcher(shared.value, min_match, min_coverage)
        for texts in batches:
            yield pd.Series([leaks(t) for t in texts])

    return match


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "leaks", min_match: int = 5,
                    min_coverage: float = 0.8, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``column``: the benchmark items whose words the text covers, whatever their order.

    Tokens are lower-case words without punctuation.  An item is leaked when
    tiles of at least ``min_match`` words cover ``min_coverage`` of it; shorter
    items must occur whole.  Items without a word never match, null texts are
    empty, repeated items are reported once each.

    The benchmark is broadcast in blocks of at most ``block_chars`` characters,
    each compared with all documents, so its size is not limited; documents are
    never shuffled.
    """
    size = benchmark.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    blocks = 1 + 2 * size // block_chars
    parts = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text")
        shared = docs.sparkSession.sparkContext.broadcast([(r[0], r[1]) for r in rows.collect()])

        parts.append(_match_block(shared, min_match, min_coverage)("text"))
    return docs.withColumn(column, F.concat(*parts))

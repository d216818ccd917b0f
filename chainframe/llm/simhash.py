"""SimHash near-duplicate detection with bit-sliced Hamming comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from chainframe.llm.components import connected_components
from chainframe.llm.text import row_key, stored

BLOCK = 2048
_CHUNK = 1 << 16
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles; zero for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(starts)).tolist())


def within_radius(prints: np.ndarray, radius: int) -> np.ndarray:
    """Bit matrix (rows: fingerprints, columns: fingerprints packed 64 to a word) of pairs within ``radius`` bits.

    Bit planes hold one bit of 64 fingerprints per word.  Carry-save counters
    add the differing bits of all pairs at once, starting so that they overflow
    just past the radius; the planes that remain are skipped as soon as every
    pair of the block has overflowed or only the diagonal is left.
    """
    n = len(prints)
    words = -(-n // 64)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((64, words * 64), dtype=np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    real = np.packbits((np.arange(words * 64) < n).astype(np.uint8), bitorder="little").view("<u8")
    levels = max(1, (radius + 1).bit_length())
    start = (1 << levels) - 1 - radius
    out = np.empty((n, words), dtype="<u8")
    step = max(1, _CHUNK // words)
    for at in range(0, n, step):
        rows = bits[at:at + step]
        flip = np.where(rows == 1, _FULL, np.uint64(0))
        counters = [np.full((len(rows), words), _FULL if start >> k & 1 else 0, dtype="<u8") for k in range(levels)]
        over = np.broadcast_to(~real, (len(rows), words)).copy()
        for plane in range(64):
            carry = planes[plane] ^ flip[:, plane, None]
            for counter in counters:
                held = counter & carry
                counter ^= carry
                carry = held
            over |= carry
            if plane % 8 == 7 and int(np.bitwise_count(~over).sum()) <= len(rows):
                break
        out[at:at + step] = ~over
    return out


def block_components(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, smallest fingerprint reachable in this block) for all that have a neighbour."""
    prints = np.unique(prints)
    near = within_radius(prints, radius)
    left = np.flatnonzero(np.bitwise_count(near).sum(1) > 1)
    waiting = np.zeros(len(prints), dtype=bool)
    waiting[left] = True
    nodes, roots = [], []
    for first in left.tolist():
        if not waiting[first]:
            continue
        waiting[first] = False
        queue = [first]
        while queue:
            at = queue.pop()
            nodes.append(at)
            roots.append(first)
            found = np.flatnonzero(np.unpackbits(near[at].view(np.uint8), bitorder="little")[:len(prints)] & waiting)
            waiting[found] = False
            queue.extend(found.tolist())
    return prints[nodes], prints[roots]


def fingerprint_links(prints: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """Links ``(u, v)`` joining all fingerprints of ``prints(bits)`` that lie within ``radius`` bits.

    Two fingerprints within the radius agree on one of ``radius + 1`` bands, so
    only those sharing a band meet.  A crowded band value is dealt into blocks
    that meet pair by pair.  Each block returns a spanning forest of its links,
    never all pairs.
    """
    edges = [round(64 * k / (radius + 1)) for k in range(radius + 2)]
    bands = F.array(*[F.shiftrightunsigned(F.shiftleft("bits", 64 - high), 64 - high + low)
                      for low, high in zip(edges, edges[1:])])
    keyed = prints.select("bits", F.posexplode(bands).alias("band", "value"))
    crowded = (keyed.groupBy("band", "value").count().where(F.col("count") > block)
               .select("band", "value", F.ceil(F.col("count") / block).cast("int").alias("parts")))
    dealt = (keyed.join(crowded, ["band", "value"], "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("bits"), "parts").cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .groupBy("band", "value", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
             .agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1).select("members"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members in batch["members"]:
                nodes, roots = block_components(np.asarray(members, dtype=np.int64).view(np.uint64), radius)
                if len(nodes):
                    yield pd.DataFrame({"u": nodes.view(np.int64), "v": roots.view(np.int64)})

    return dealt.mapInPandas(compare, "u long, v long").where("u <> v")


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: ``doc_id, row_key, group, fingerprint, component_id``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``radius`` differing bits.  A null text counts as empty; texts without words
    share fingerprint zero and are linked like any other.  Repeated ids are
    repeated rows; null ids never name a component unless it has no other id, and
    ``group`` tells such components apart.
    """
    @F.pandas_udf("long")
    def sketch(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    marked = stored(docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), sketch("text").alias("bits")),
                    "fingerprints")
    first = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(first.select("bits"), radius))
    grouped = (first.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
               .withColumn("root", F.coalesce("root", "bits")))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "root").select("bits", F.col("root").alias("group"), "component_id")
    return (marked.join(named, "bits")
            .select("doc_id", "row_key", "group", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                    "component_id"))

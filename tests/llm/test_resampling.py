"""Importance resampling against a plain computation of every number."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from chainframe.llm.resampling import feature_buckets, resample

SCHEMA = "doc_id long, text string, score string, n_words int"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


TEXTS = ["", None, "One TWO two one", "x", "...", "Éa école ÉCOLE naïve 北京 a_b-c 9", "word" * 5000 + " tail", "the cat sat " * 40,
         "the cat sat " * 40] + [" ".join(f"w{(i * j) % 23}" for j in range(15 + i)) for i in range(40)]


def test_buckets_equal_the_checksum_of_each_feature():
    for text, (n, got) in zip(TEXTS, feature_buckets(TEXTS, 10000)):
        words, want = features(text)
        assert n == len(words) and got.tolist() == want


@pytest.mark.parametrize("target", [["the cat sat on w1 w2 w3", None, "w4 w5", "w4 w5"], []])
def test_draw_equals_a_plain_computation(spark, target):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)]
    s, t = Counter(), Counter()
    for text in TEXTS:
        s.update(features(text)[1])
    for text in target:
        t.update(features(text)[1])
    size_s, size_t = sum(s.values()), sum(t.values())
    scored = {}
    for i, text, *_ in rows:
        words, mine = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (size_s + 10000) / ((s[b] + 1) * (size_t + 10000)))) for b in mine]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scored[i] = (len(mine), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words) >= 20)
    order = sorted((i for i in scored if scored[i][3]), key=lambda i: (-scored[i][2], i))
    ranks = {i: k + 1 for k, i in enumerate(order[:len(order) * 25 // 100])}
    out = resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(x,) for x in target], "text string"))
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in out.collect()} == {
        i: (*v[:3], ranks.get(i)) for i, v in scored.items()}
    assert len(ranks) > 5


def test_an_empty_corpus_gives_no_rows(spark):
    assert resample(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "text string")).collect() == []

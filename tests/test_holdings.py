"""Open lots, time-weighted averages and fund tracing against brute force over built transfers."""

import random
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from chainframe.operators.activity import token_swaps
from chainframe.operators.tracing import trace_funds

SCHEMA = ("network string, id long, timestamp timestamp, token binary, from_address binary, to_address binary, "
          "value decimal(38,0), block_number long, log_index int")
DAY = 86400


def wallet(i: int) -> bytearray:
    return bytearray(i.to_bytes(20, "big"))


def build(seed: int, n: int, wallets: int, top: int = 50):
    """Transfers of two tokens in two networks: wallet 0 is the zero address, wallet 1 takes part in a third of all."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        block = rnd.randrange(0, 40_000)
        a, b = (1 if rnd.random() < 0.2 else rnd.randrange(wallets) for _ in range(2))
        seconds = None if rnd.random() < 0.03 else block * 13
        rows.append((rnd.choice(["a", "b"]), (block << 32) + i, seconds, rnd.choice([1, 2]), a, b, rnd.randrange(top), block, i))
    return rows


def frame(spark, rows):
    data = [(n, i, None if s is None else datetime.fromtimestamp(s, timezone.utc), wallet(t), wallet(a), wallet(b), Decimal(v), k, x)
            for n, i, s, t, a, b, v, k, x in rows]
    random.Random(1).shuffle(data)
    return spark.createDataFrame(data, SCHEMA)


def number(b) -> int:
    return int.from_bytes(bytes(b), "big")


def trace_by_hand(rows, seeds):
    reached = {s: (0, None, None) for s in seeds}
    for n, i, _, _, a, b, v, _, _ in sorted(rows, key=lambda r: r[1]):
        if v and a and b and (n, a) in reached and (n, b) not in reached:
            reached[n, b] = (reached[n, a][0] + 1, a, i)
    return reached


def traced(df):
    return {(r["network"], number(r["address"])): (r["hops"], r["source"] and number(r["source"]), r["transfer_id"])
            for r in df.collect()}


def test_trace_reaches_each_wallet_by_its_earliest_arrival(spark, run_dir):
    rows = build(8, 300, 150)
    seeds = [("a", 1), ("a", 5), ("b", 149)]
    df = spark.createDataFrame([(n, wallet(w)) for n, w in seeds + seeds[:1]], "network string, address binary")
    got = traced(trace_funds(frame(spark, rows), f"{run_dir}/t", df))
    want = trace_by_hand(rows, seeds)
    assert got == want and max(v[0] for v in want.values()) > 3


def test_money_sent_before_arrival_carries_nothing_on(spark, run_dir):
    # 1 pays 2 at the end, 2 had paid 3 before; 4 is paid early by 3 and late, over more hops, by 2.
    rows = [("a", i, 0, 1, a, b, 5, i, 0) for i, (a, b) in enumerate([(2, 3), (3, 4), (1, 2), (2, 5), (5, 4), (0, 6), (2, 0)])]
    seed = spark.createDataFrame([("a", wallet(1))], "network string, address binary")
    assert traced(trace_funds(frame(spark, rows), f"{run_dir}/t", seed)) == {
        ("a", 1): (0, None, None), ("a", 2): (1, 1, 2), ("a", 5): (2, 2, 3), ("a", 4): (3, 5, 4)}
    # By default the first sender starts.
    assert traced(trace_funds(frame(spark, rows), f"{run_dir}/u"))["a", 2] == (0, None, None)


def test_swaps_cancel_what_a_wallet_passes_on(spark):
    # One transaction: 1 sells token 1 to 2 for token 2 and passes token 3 on; 5 only receives; 0 takes part but never swaps.
    rows = [("a", i, 60, t, a, b, v, 5, i) for i, (t, a, b, v) in enumerate(
        [(1, 1, 2, 10), (2, 2, 1, 4), (3, 9, 1, 7), (3, 1, 5, 7), (1, 0, 5, 1), (2, 5, 0, 0), (1, 6, 0, 3), (2, 0, 6, 2)])]
    df = frame(spark, rows).withColumn("transaction_hash", F.lit("tx").cast("binary"))
    got = {number(r["address"]): (number(r["sold_token"]), int(r["sold"]), number(r["bought_token"]), int(r["bought"]))
           for r in token_swaps(df).collect()}
    assert got == {1: (1, 10, 2, 4), 2: (2, 4, 1, 10), 6: (1, 3, 2, 2)}

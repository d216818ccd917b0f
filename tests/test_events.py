"""Known events and approvals over built logs: exact values, malformed shapes, and the latest approval wins."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from chainframe.operators.events import (approval_logs, approvals, decode_known_events, filter_contract, malformed_event_logs,
                                         signature_types, standing_approvals)
from chainframe.operators.transfers import wide_wallet_balances

LOGS = ("network string, block_number long, log_index int, address binary, tx_hash binary, topic0 binary, "
        "topic1 binary, topic2 binary, topic3 binary, data binary")
TOPICS = "topic0 binary, name string, signature string, indexed_inputs int, data_words int"


def word(v: int) -> bytearray:
    return bytearray(v.to_bytes(32, "big"))


def log(index, topic, t1=None, t2=None, t3=None, data=b"", address=9, block=1):
    return ("n", block, index, bytearray(address.to_bytes(20, "big")), word(0), word(topic), t1, t2, t3, bytearray(data))


# Made-up events and logs for the tests; the topics are plain numbers.
EVENTS = [(word(1), "Staked", "Staked(address,uint256,uint64)", 1, 2), (word(2), "Note", "Note(bytes32,int256)", 2, 0),
          (word(3), "Memo", "Memo(address,bytes)", 1, None), (word(4), "Pause", "Pause()", 0, 0)]


def test_each_log_is_decoded_by_its_own_event(spark):
    most = 2 ** 256 - 1
    rows = [log(0, 1, word(0xabc), data=word(most) + word(0)), log(1, 2, word(5), word(most)), log(2, 3, word(1), data=b"x"),
            log(3, 4), log(4, 77, word(1)),
            log(10, 1, data=word(1) + word(2)), log(11, 1, word(1), word(2), data=word(1) + word(2)), log(12, 1, word(1), data=word(1)),
            log(13, 2, word(5), bytearray(31)), log(14, 4, None, None, word(1)), log(15, 4, data=b"\0")]
    logs, events = spark.createDataFrame(rows + rows[:6], LOGS), spark.createDataFrame(EVENTS, TOPICS)
    df = decode_known_events(logs, events)
    got = {(r["log_index"], r["position"]): (r["event"], r["type"], r["value"]) for r in df.collect()}
    assert df.count() == len(got) and got == {
        (0, 0): ("Staked", "address", "0x" + f"{0xabc:040x}"), (0, 1): ("Staked", "uint256", str(most)), (0, 2): ("Staked", "uint64", "0"),
        (1, 0): ("Note", "bytes32", "0x" + f"{5:064x}"), (1, 1): ("Note", "int256", "0x" + "f" * 64)}
    bad = {r["log_index"]: r["reason"] for r in malformed_event_logs(logs, events).collect()}
    assert bad == {10: "topic1", 11: "topic2", 12: "data", 13: "topic2", 14: "topic3", 15: "data"}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    assert filter_contract(logs, bytes(20)).count() == 0


def test_signature_types(spark):
    df = spark.createDataFrame([("A(address, uint8)",), ("B()",)], "s string").select(signature_types("s").alias("t"))
    assert [r["t"] for r in df.collect()] == [["address", "uint8"], []]


def test_the_latest_approval_stands_whatever_the_order(spark):
    registry = spark.createDataFrame([("n", bytearray((9).to_bytes(20, "big")), 2, "T", 0)],
                                     "network string, address binary, start_block long, symbol string, decimals int")
    rows = [log(0, 1, word(1), word(2), data=word(50), block=5), log(1, 1, word(1), word(2), data=word(70), block=5),
            log(0, 1, word(1), word(3), data=word(9), block=3), log(0, 1, word(1), word(3), data=word(0), block=4),
            log(1, 1, word(4), word(3), data=word(2 ** 256 - 1), block=4), log(2, 1, word(5), word(3), data=word(3), block=4),
            log(3, 1, word(6), word(3), data=word(3), block=4), log(4, 1, word(1), word(2), data=b"", block=9),
            log(0, 1, word(7), word(2), data=word(5), block=1), log(5, 1, word(7), word(2), data=word(5), address=8, block=6)]
    held = spark.createDataFrame([("n", bytearray((9).to_bytes(20, "big")), bytearray(w.to_bytes(20, "big")), Decimal(b))
                                  for w, b in ((1, 60), (4, 10 ** 37), (5, -8))], "network string, token binary, address binary, balance decimal(38,0)")
    for seed in range(2):
        random.Random(seed).shuffle(rows)
        found = approval_logs(spark.createDataFrame(rows + rows[:3], LOGS), registry, bytes(word(1)))
        got = {(r["owner"][-1], r["spender"][-1]): (r["value"], r["block_number"], r["log_index"], int(r["exposed"]))
               for r in standing_approvals(approvals(found), held).collect()}
        assert got == {(1, 2): ("70", 5, 1, 60), (4, 3): (str(2 ** 256 - 1), 4, 1, 10 ** 37), (5, 3): ("3", 4, 2, 0), (6, 3): ("3", 4, 3, 0)}
        assert [r["log_index"] for r in found.where(F.col("reason").isNotNull()).collect()] == [4]


def test_wide_balances_sum_to_zero_per_token(spark):
    rnd = random.Random(6)
    rows, want = [], {}
    for i in range(400):
        token, a, b, v = rnd.randrange(2), rnd.randrange(5), rnd.randrange(5), rnd.choice([0, 5, 2 ** 256 - 1, 2 ** 255, 10 ** 38])
        rows.append(log(i, 1, word(a), word(b), data=word(v), address=token, block=i))
        want[token, a] = want.get((token, a), 0) - v
        want[token, b] = want.get((token, b), 0) + v
    got = {(r["token"][-1], r["address"][-1]): int(r["balance"])
           for r in wide_wallet_balances(spark.createDataFrame(rows, LOGS), bytes(word(1))).collect()}
    assert got == want and max(want.values()) > 2 ** 256
    assert all(sum(v for (t, _), v in got.items() if t == token) == 0 for token in range(2))

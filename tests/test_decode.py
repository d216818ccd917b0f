"""Native 256-bit decoding, defects, exact rendering and wide sums against Python integers."""

from decimal import Decimal
from chainframe.functions.decode import decode_amount, topic_address, transfer_defect

EDGE_VALUES = [0, 1, 255, 2 ** 64 - 1, 2 ** 64, 10 ** 38 - 1, 10 ** 38, 2 ** 128, 2 ** 255, 2 ** 256 - 1]


def word(v: int) -> bytearray:
    return bytearray(v.to_bytes(32, "big"))


def test_decode_amount_fits_38_digits_or_is_null(spark):
    df = spark.createDataFrame([(i, word(v)) for i, v in enumerate(EDGE_VALUES)], "i int, w binary")
    got = {r["i"]: r["v"] for r in df.select("i", decode_amount("w").alias("v")).collect()}
    for i, v in enumerate(EDGE_VALUES):
        assert got[i] == (Decimal(v) if v < 10 ** 38 else None), v


def test_transfer_defect_reasons_in_order(spark):
    w = bytearray(32)
    short = bytearray(16)
    rows = [
        ("ok", w, w, None, w),
        ("no_topic1", None, w, None, w),
        ("short_topic2", w, short, None, w),
        ("null_topic2", w, None, None, w),
        ("topic3", w, w, w, w),
        ("short_data", w, w, None, short),
        ("empty_data", w, w, None, bytearray()),
        ("two_words", w, w, None, w + w),
    ]
    df = spark.createDataFrame(rows, "k string, topic1 binary, topic2 binary, topic3 binary, data binary")
    got = {r["k"]: r["reason"] for r in df.select("k", transfer_defect().alias("reason")).collect()}
    assert got == {"ok": None, "no_topic1": "topic1", "short_topic2": "topic2", "null_topic2": "topic2",
                   "topic3": "topic3", "short_data": "data", "empty_data": "data", "two_words": "data"}


def test_topic_address_takes_low_20_bytes(spark):
    addr = bytes(range(1, 21))
    df = spark.createDataFrame([(bytearray(12) + bytearray(addr),)], "t binary")
    assert bytes(df.select(topic_address("t")).first()[0]) == addr

"""Row-level data-quality checks, keyed upserts and lifetime aggregates on built rows."""

from pyspark.sql import functions as F

from chainframe.operators import quality
from chainframe.operators.rollup import (cumulative_count, cumulative_first, cumulative_last, cumulative_max,
                                         cumulative_min, cumulative_sum)
from chainframe.sources.store import upsert_entities


def test_unique_key_references_and_required(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "b", None), (2, None, "y"), (3, "c", "zz")],
                                 "id int, ref string, note string")
    assert [r["id"] for r in quality.check_unique_key(rows, ["id"]).collect()] == [1]
    table = rows.withColumn("network", F.lit("n")).unionByName(rows.withColumn("network", F.lit("m")))
    entity = spark.createDataFrame([("n", "a"), ("n", "b"), ("n", "b"), ("m", "c")], "network string, value string")
    report = quality.reference_report({"t.ref": (table, "e"), "u.ref": (table.where("ref = 'a'"), "e")}, {"e": entity})
    refs = [r["ref"] for r in rows.collect()]
    assert {(r["network"], r["reference"]): (r["rows"], r["dangling"], r["passed"]) for r in report.collect()} == {
        ("n", "t.ref"): (len(refs), sum(r not in ("a", "b") for r in refs), False),
        ("m", "t.ref"): (len(refs), sum(r != "c" for r in refs), False),
        ("n", "u.ref"): (refs.count("a"), 0, True), ("m", "u.ref"): (refs.count("a"), refs.count("a"), False)}
    nulls = quality.check_required(rows, ["ref", "note"]).first()
    assert (nulls["ref"], nulls["note"]) == (1, 1)


def test_upsert_keeps_the_newest_row_per_key(spark):
    current = spark.createDataFrame([(1, 10, 1), (2, 20, 1)], "id int, balance int, block int")
    updates = spark.createDataFrame([(2, 25, 3), (3, 30, 2), (3, 31, 4)], "id int, balance int, block int")
    got = {r["id"]: r["balance"] for r in upsert_entities(current, updates, ["id"], "block").collect()}
    assert got == {1: 10, 2: 25, 3: 31}


def test_lifetime_aggregates_over_bucket_rows(spark):
    buckets = spark.createDataFrame(
        [("g", 1, 2, 5, 3, 7, 3, 7), ("g", 2, 1, 9, 9, 9, 9, 9), ("g", 3, 3, 11, 1, 12, 1, 12),
         ("h", 1, 1, 4, 4, 4, 4, 4)],
        "grp string, timestamp int, count int, sum int, min int, max int, first int, last int")
    out = buckets.select(
        "grp", "timestamp",
        cumulative_count("count", ["grp"]).alias("tc"), cumulative_sum("sum", ["grp"]).alias("ts"),
        cumulative_min("min", ["grp"]).alias("tmin"), cumulative_max("max", ["grp"]).alias("tmax"),
        cumulative_first("first", ["grp"]).alias("tf"), cumulative_last("last", ["grp"]).alias("tl"))
    got = {(r["grp"], r["timestamp"]): tuple(r)[2:] for r in out.collect()}
    assert got[("g", 3)] == (6, 25, 1, 12, 3, 12)
    assert got[("g", 2)] == (3, 14, 3, 9, 3, 9)
    assert got[("h", 1)] == (1, 4, 4, 4, 4, 4)


def test_resolve_reference_within_network(spark):
    from chainframe.operators.entities import resolve_reference
    transfers = spark.createDataFrame([("n1", "t1", 5), ("n2", "t1", 6), ("n1", "t9", 7)],
                                      "network string, token string, value int")
    tokens = spark.createDataFrame([("n1", "t1", "AAA", 6), ("n2", "t1", "BBB", 18)],
                                   "network string, id string, symbol string, decimals int")
    got = {(r["network"], r["token"]): (r["token_symbol"], r["token_decimals"])
           for r in resolve_reference(transfers, "token", tokens, scope=["network"]).collect()}
    assert got == {("n1", "t1"): ("AAA", 6), ("n2", "t1"): ("BBB", 18), ("n1", "t9"): (None, None)}


def test_time_bucket_and_normalized_header(spark):
    import datetime as dt

    from chainframe.functions.time import time_bucket
    from chainframe.operators.entities import normalize_header
    df = spark.createDataFrame([(1, 1_772_326_799)], "number int, timestamp int")
    row = normalize_header(df).select("number", "time", time_bucket("time", "hour").alias("h"),
                                      time_bucket("time", "day").alias("d")).first()
    utc = dt.timezone.utc
    assert row["time"].replace(tzinfo=utc) == dt.datetime(2026, 3, 1, 0, 59, 59, tzinfo=utc).astimezone(utc)
    assert row["h"].replace(tzinfo=utc).hour == 0 and row["d"].replace(tzinfo=utc).day == 1

"""Laws the results must obey, and checks on the physical plans."""

import contextlib
import io
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chainframe.operators import transfers as tr
from chainframe.plans import blocks, ledger, transfers
from chainframe.sources.registry import token_registry
from chainframe.sources.tables import ChainTables
from tests.compare import spark_rows
from tests.test_reference_sql import QUERIES


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def plan_text(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_balances_sum_to_zero_per_token(spark, root):
    # every transfer debits one wallet and credits another; mints debit the zero address
    sums = (ledger.current_balances(ChainTables(spark, root)).groupBy("network", "token")
            .agg(F.sum("balance").alias("total")).collect())
    assert sums and all(r["total"] == 0 for r in sums)


def test_days_equal_merged_hours(spark, root):
    rolled = blocks.stats_rollup(spark, root)
    hours = rolled.where(F.col("interval") == "hour").withColumn("day", F.date_trunc("day", "timestamp"))
    merged = hours.groupBy("network", F.col("day").alias("timestamp")).agg(
        F.sum("count").alias("count"), F.max("max").alias("max"), F.min("min").alias("min"),
        F.sum("sum").alias("sum"), F.min("first").alias("first"), F.max("last").alias("last"))
    days = rolled.where(F.col("interval") == "day").select("network", "timestamp", "count", "max", "min", "sum",
                                                           "first", "last")
    day_keys = days.select("network", "timestamp")
    assert sorted(spark_rows(merged.join(day_keys, ["network", "timestamp"], "left_semi"))) == sorted(spark_rows(days))


def test_repartitioning_changes_nothing(spark, root):
    t = ChainTables(spark, root)
    registry, topic = token_registry(t.token_config), t.transfer_topic()
    base = tr.transfers(t.chain_logs, t.chain_blocks, registry, topic)
    shuffled = tr.transfers(t.chain_logs.repartition(13), t.chain_blocks.repartition(5), registry, topic)
    assert sorted(spark_rows(base)) == sorted(spark_rows(shuffled))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_nested_loop_join_or_unpartitioned_window(spark, data_dir, name):
    text = plan_text(QUERIES[name](spark, f"{data_dir}/sf0.001"))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    for line in text.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_transfer_plan_scans_logs_once_with_pushed_filters(spark, data_dir):
    text = plan_text(transfers.balance_deltas(spark, f"{data_dir}/sf0.001"))
    log_scans = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "chain_logs" in ln]
    assert len(log_scans) == 1
    assert "EqualTo(topic0" in log_scans[0] and "In(address" not in log_scans[0]
    formatted = plan_text(transfers.balance_deltas(spark, f"{data_dir}/sf0.001"), "formatted")
    schemas = [ln for ln in formatted.splitlines() if ln.startswith("ReadSchema:") and "log_index" in ln]
    assert len(schemas) == 1
    assert "data:binary" in schemas[0] and "tx_hash" not in schemas[0]


def test_as_of_lookup_has_no_range_join(spark, data_dir):
    text = plan_text(blocks.block_at_time(spark, f"{data_dir}/sf0.001"))
    joins = [ln for ln in text.splitlines() if "Join" in ln]
    assert joins and all("Hash" in ln or "SortMerge" in ln for ln in joins)
    by_kind = defaultdict(int)
    for ln in joins:
        by_kind["range"] += "<=" in ln or ">=" in ln
    assert by_kind["range"] == 0

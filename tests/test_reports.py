"""Jobs whose result is not one exact SQL answer: approximations against exact
counts, audits and constraints against known laws, and job idempotence."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chainframe.operators import quality, transfers as tr
from chainframe.operators.balances import token_balance_changes
from chainframe.plans import blocks, ledger, transfers
from chainframe.plans.ledger import run_resume
from chainframe.plans.transfers import deltas_of, registry_of, transfers_of
from chainframe.schemas import CHAIN_BLOCKS
from chainframe.sources.tables import ChainTables
from tests.compare import dense_headers


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_active_accounts_within_five_percent(spark, sf):
    exact = {(r["network"], bytes(r["token"]), r["day"]): r["active_accounts"]
             for r in ledger.daily_token_activity(spark, sf).collect()}
    approx = {(r["network"], bytes(r["token"]), r["day"]): r["active_accounts"]
              for r in ledger.approx_daily_active_accounts(spark, sf).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n <= 10:
            assert approx[key] == n, key
        else:
            assert abs(approx[key] - n) <= 0.05 * n, (key, approx[key], n)


def exact_quantile(values, p):
    n = len(values)
    need = p * n
    for i, v in enumerate(values):
        if i + 1 >= need - 1e-9:
            return v
    return values[-1]


def test_approx_quantiles_within_one_percent_of_rank(spark, sf):
    rows = (transfers_of(ChainTables(spark, sf)).where(F.col("timestamp").isNotNull())
            .select("network", "token", F.to_date("timestamp").alias("day"), F.col("value").cast("double").alias("v"))
            .collect())
    groups = defaultdict(list)
    for r in rows:
        groups[(r["network"], bytes(r["token"]), r["day"])].append(r["v"])
    got = ledger.approx_transfer_value_quantiles(spark, sf).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["network"], bytes(r["token"]), r["day"])])
        assert r["transfers"] == len(values)
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = exact_quantile(values, max(q - 0.01, 0.0))
            hi = exact_quantile(values, min(q + 0.01, 1.0))
            assert lo <= est <= hi or math.isclose(est, lo) or math.isclose(est, hi), (q, est, lo, hi)


def test_audit_report_has_46_rows_per_network_and_genesis_chains_pass(spark, sf):
    report = blocks.rollup_audit_report(spark, sf).collect()
    per_network = defaultdict(list)
    for r in report:
        per_network[r["network"]].append(r)
    for network, rows in per_network.items():
        assert len(rows) == 46
        if network.startswith("sorrel"):
            assert all(r["passed"] for r in rows), [r for r in rows if not r["passed"]]


def test_audit_counts_a_corrupted_row(spark, sf):
    stats = blocks.stats_rollup(spark, sf).where(F.col("interval") == "hour")
    first = stats.orderBy("network", "timestamp").limit(1).collect()[0]
    broken = stats.withColumn("max", F.when((F.col("network") == first["network"])
                                            & (F.col("timestamp") == first["timestamp"]), F.col("max") + 1)
                              .otherwise(F.col("max")))
    times = blocks.bk.block_times(ChainTables(spark, sf).chain_blocks)
    rows = {(r["network"], r["check"]): r["violations"]
            for r in quality.audit_table("stats_hour", broken, times).collect()}
    assert rows[(first["network"], "max_eq_last")] == 1


def test_constraints_hold_on_chains_that_start_mid_history(spark, sf, run_dir):
    report = blocks.write_guarded_rollups(spark, sf, run_dir, strict=True).collect()
    networks = {r["network"] for r in report}
    assert len(report) == 12 * len(networks) and all(r["passed"] for r in report)
    assert any(n.startswith("basalt") for n in networks)
    assert {r["network"] for r in spark.read.parquet(f"{run_dir}/groups_hour").select("network").distinct().collect()} == networks


def test_constraints_refuse_a_network_with_a_missing_block(spark, run_dir):
    dense_headers(spark, {"late": 17_000_300, "whole": 17_000_300}, {"late": 17_001_330}).write.parquet(f"{run_dir}/in/chain_blocks.parquet")
    with pytest.raises(quality.ConstraintViolation, match="late break stats_hour_sum"):
        blocks.write_guarded_rollups(spark, f"{run_dir}/in", f"{run_dir}/out", strict=True)
    report = spark.read.parquet(f"{run_dir}/out/constraint_report").collect()
    failed = {(r["network"], r["constraint"]) for r in report if not r["passed"]}
    assert {n for n, _ in failed} == {"late"} and ("late", "groups_hour_total_count_sum") in failed
    assert {r["network"] for r in spark.read.parquet(f"{run_dir}/out/stats_hour").select("network").distinct().collect()} == {"whole"}


def test_rollup_job_inventory_matches_single_rollups(spark, sf):
    inventory = {(r["table"], r["network"]): r["rows"] for r in blocks.block_rollups(spark, sf).collect()}
    assert len({t for t, _ in inventory}) == 10
    single = blocks.group_2_rollup(spark, sf).where(F.col("interval") == "day").groupBy("network").count().collect()
    for r in single:
        assert inventory[("group_2_day", r["network"])] == r["count"]


def test_resume_again_changes_nothing_with_late_headers(spark, sf, run_dir):
    t = ChainTables(spark, sf)
    newest = t.chain_blocks.groupBy("network").agg((F.max("number") - F.count("*") / 10).alias("cut"))
    early = t.chain_blocks.join(newest, "network").where(F.col("number") < F.col("cut")).drop("cut")
    held = tr.balance_deltas(tr.transfers(t.chain_logs, early, registry_of(t), t.transfer_topic()))
    first = sorted(map(tuple, run_resume(spark, t.balance_checkpoint, held, run_dir, version=1).collect()))
    assert sorted(map(tuple, run_resume(spark, t.balance_checkpoint, held, run_dir, version=2).collect())) == first
    assert sorted(map(tuple, run_resume(spark, t.balance_checkpoint, deltas_of(t), run_dir, version=3).collect())) == first


def test_audit_covers_a_network_without_a_closed_day(spark):
    rows = [(bytes([i]) * 32, "young", i, 1772323200 + 3600 * i) for i in range(20)]
    headers = spark.createDataFrame([r + (None,) * 11 for r in rows], CHAIN_BLOCKS)
    tables = blocks.rollups_from_base(blocks.rollup_base(headers), blocks.bk.heads(headers))
    report = quality.audit_report(tables, blocks.bk.block_times(headers), headers.select("network").distinct()).collect()
    assert len(report) == len({(r["check"], r["table"]) for r in report}) == 46
    assert {r["rows"] for r in report if r["table"] == "stats_day"} == {0}


def test_holder_changes_of_a_small_ledger(spark):
    day = 86400
    moves = [("a", 0, 5), ("b", 0, 5), ("b", 10, -5), ("a", day, -5), ("c", day, 5), ("c", 3 * day, -5), ("d", day, -1)]
    deltas = spark.createDataFrame([("n", b"t", who.encode(), s, d) for who, s, d in moves],
                                   "network string, token binary, account binary, s long, delta long")
    deltas = deltas.withColumn("timestamp", F.timestamp_seconds("s")).withColumn("delta", F.col("delta").cast("decimal(38,0)"))
    heads = spark.createDataFrame([("n", 3 * day)], "network string, head_time long")
    got = {(bytes(r["address"]), r["day"].day, r["became_holder"], int(r["balance"]))
           for r in token_balance_changes(deltas, heads).collect()}
    assert got == {(b"a", 1, True, 5), (b"a", 2, False, 0), (b"c", 2, True, 5)}


def test_composed_job_runs_again_into_the_same_folder(spark, sf, run_dir):
    first = sorted(map(tuple, ledger.composed_wallet_balances(spark, sf, run_dir).collect()))
    records = spark.read.parquet(f"{run_dir}/balances/transfer_record").count()
    assert sorted(map(tuple, ledger.composed_wallet_balances(spark, sf, run_dir).collect())) == first
    assert spark.read.parquet(f"{run_dir}/balances/transfer_record").count() == records


def test_top_holders_keep_ties(spark, sf):
    rows = ledger.top_token_holders(spark, sf).collect()
    by_token = defaultdict(list)
    for r in rows:
        by_token[(r["network"], bytes(r["token"]))].append(r)
    for holders in by_token.values():
        assert all(h["balance"] > 0 for h in holders)
        assert all(h["rank"] <= 10 for h in holders)


def test_transfer_job_stores_every_table(spark, sf, run_dir):
    paths = transfers.run_transfer_index(spark, sf, run_dir)
    for name in ("transfer", "quarantine", "transfer_data", "account", "token", "transfer_stats", "account_balance"):
        assert spark.read.parquet(paths[name]).count() > 0, name


def test_reference_audit_passes_but_for_saved_balances(spark, sf, run_dir):
    report = {(r["network"], r["reference"]): r for r in ledger.reference_audit(spark, sf, run_dir).collect()}
    assert len({reference for _, reference in report}) == 12
    assert all(r["passed"] for (_, reference), r in report.items() if not reference.startswith(("balance_checkpoint", "transfer.block_hash")))
    assert all(r["rows"] > 0 for r in report.values())

"""Balance jobs and token/network reports built on the transfer table."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainframe.functions.keys import wallet_key
from chainframe.operators import activity, balances, holdings, quality
from chainframe.operators import blocks as bk
from chainframe.operators import transfers as tr
from chainframe.operators.tracing import trace_funds
from chainframe.plans.transfers import deltas_of, kept_transfers, registry_of, run_transfer_index, transfers_of
from chainframe.session import work_dir
from chainframe.sources.store import VersionedTable, path_exists, write_table
from chainframe.sources.tables import ChainTables

# Instant of the point-in-time balance report when none is given: mid-month of the covered period.
DEFAULT_BALANCE_INSTANT = datetime(2026, 3, 16, tzinfo=timezone.utc)


def _tables(spark: SparkSession, root: str) -> ChainTables:
    return ChainTables(spark, root)


def run_composed_balances(spark: SparkSession, transfer_path: str, token_path: str, out: str) -> dict[str, str]:
    """The downstream balance job over the upstream job's stored tables.

    Writes token copies, transfer records (each id once; a stored id is never
    rewritten) and the wallet balance table keyed by the 40-byte id.  Run again
    with the same ``out``, it adds the new records and stores the other two
    tables anew, each run in its own folder.
    """
    upstream_transfers = spark.read.parquet(transfer_path)
    upstream_tokens = spark.read.parquet(token_path)
    run = os.path.join(out, f"run-{uuid.uuid4().hex[:12]}")
    paths = {"token": os.path.join(run, "token"), "transfer_record": os.path.join(out, "transfer_record"),
             "wallet_balance": os.path.join(run, "wallet_balance")}
    write_table(balances.mirror_tokens(upstream_tokens), paths["token"])
    records = tr.transfer_records(upstream_transfers)
    if path_exists(spark, paths["transfer_record"]):
        stored = spark.read.parquet(paths["transfer_record"]).select("network", "id")
        records = records.join(stored, on=["network", "id"], how="left_anti")
    records.write.mode("append").parquet(paths["transfer_record"])
    write_table(balances.wallet_balances(tr.balance_deltas(upstream_transfers)), paths["wallet_balance"])
    return paths


def composed_wallet_balances(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the transfer job, then the downstream balance job on its stored tables."""
    out = out or work_dir(spark, "composed_wallet_balances")
    upstream = run_transfer_index(spark, root, os.path.join(out, f"upstream-{uuid.uuid4().hex[:12]}"))
    paths = run_composed_balances(spark, upstream["transfer"], upstream["token"], os.path.join(out, "balances"))
    return spark.read.parquet(paths["wallet_balance"])


def run_resume(spark: SparkSession, checkpoint: DataFrame, deltas: DataFrame, out: str,
               version: int) -> DataFrame:
    """Merge the deltas after each network's checkpoint block into the stored balances.

    The stored table ``out/wallet_balance`` starts as the saved checkpoint
    (version 0); each run stores only the keys it changed as a new version,
    and ``out/checkpoint_block`` records the highest block applied to each
    network.  Rewriting a version replaces it, so a replayed run changes
    nothing, and a second run finds nothing new to apply.
    """
    state = VersionedTable(spark, os.path.join(out, "wallet_balance"), balances.BALANCE_KEY)
    cuts = VersionedTable(spark, os.path.join(out, "checkpoint_block"), ["network"])
    if not state.committed_versions():
        seed = balances.unique_checkpoint(checkpoint).select(
            "network", wallet_key("token", "address").alias("id"), *balances.BALANCE_KEY[1:],
            "balance", "last_updated_block")
        state.write(seed, 0)
        cuts.write(balances.checkpoint_blocks(checkpoint), 0)
    stored = state.read(before=version)
    cut = cuts.read(before=version)
    changed = state.write(balances.resume_balances(stored, balances.deltas_after(deltas, cut)), version)
    applied = changed.groupBy("network").agg(F.max("last_updated_block").alias("_applied"))
    covered = (cut.join(applied, on="network", how="full")
               .select("network", F.greatest("checkpoint_block", "_applied").alias("checkpoint_block")))
    cuts.write(covered, version)
    return state.read()


def resume_wallet_balances(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    out = out or work_dir(spark, "resume_wallet_balances")
    return run_resume(spark, t.balance_checkpoint, deltas_of(t), out, version=1)


def balances_from_start_block(spark: SparkSession, root: str, start_blocks: DataFrame | None = None) -> DataFrame:
    """Wallet balances over the transfers from a chosen block of each network on, starting from zero.

    ``start_blocks(network, start_block)`` holds one row per network; networks
    without one start at block 0.  By default each network starts right after
    its stored checkpoint, which shows what changed since.
    """
    t = _tables(spark, root)
    cut = balances.blocks_before(t.balance_checkpoint, start_blocks)
    return balances.wallet_balances(balances.deltas_after(deltas_of(t), cut))


def checkpoint_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return balances.reconcile_checkpoint(t.balance_checkpoint, deltas_of(t))


def balance_at_time(spark: SparkSession, root: str, instant: datetime = DEFAULT_BALANCE_INSTANT) -> DataFrame:
    return balances.balances_at(deltas_of(_tables(spark, root)), instant)


def current_balances(t: ChainTables) -> DataFrame:
    return balances.wallet_balances(deltas_of(t))


def top_token_holders(spark: SparkSession, root: str) -> DataFrame:
    return balances.top_token_holders(current_balances(_tables(spark, root)))


def top_senders_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return balances.top_senders(transfers_of(_tables(spark, root)))


def holder_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return balances.holder_counts_daily(deltas_of(t), bk.heads(t.chain_blocks))


def token_balance_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return balances.token_balance_changes(deltas_of(t), bk.heads(t.chain_blocks))


def token_supply_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return balances.token_supply_daily(transfers_of(t), bk.heads(t.chain_blocks))


def daily_token_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_token_activity(transfers_of(_tables(spark, root)))


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_daily_active_accounts(transfers_of(_tables(spark, root)))


def approx_transfer_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_transfer_value_quantiles(transfers_of(_tables(spark, root)))


def counterparty_flows(spark: SparkSession, root: str) -> DataFrame:
    return activity.counterparty_flows(transfers_of(_tables(spark, root)))


def wallet_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.wallet_activity_summary(transfers_of(_tables(spark, root)))


def transfer_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return activity.transfer_value_histogram(transfers_of(_tables(spark, root)))


def trailing_week_volume(spark: SparkSession, root: str) -> DataFrame:
    return activity.trailing_week_volume(transfers_of(_tables(spark, root)))


def event_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return activity.event_topic_counts(tr.unique_logs(t.chain_logs), bk.block_entities(t.chain_blocks),
                                       t.event_topics)


def hourly_network_activity(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return activity.hourly_network_activity(tr.unique_logs(t.chain_logs), bk.block_entities(t.chain_blocks),
                                            transfers_of(t))


def network_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    transfers_df = transfers_of(t)
    candidates = tr.route_logs(tr.transfer_topic_logs(t.chain_logs, t.transfer_topic()), registry_of(t))
    networks = t.chain_blocks.select("network").where(F.col("network").isNotNull()).distinct()
    return activity.network_summary(bk.block_entities(t.chain_blocks), networks, tr.unique_logs(t.chain_logs),
                                    transfers_df, tr.active_tokens(candidates),
                                    tr.accounts_first_seen(transfers_df))


def token_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    transfers_df = transfers_of(t)
    return activity.token_summary(transfers_df, registry_of(t),
                                  balances.wallet_balances(tr.balance_deltas(transfers_df)))


def open_token_lots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Received transfers that wallets still hold in full or part, first in, first out."""
    return holdings.open_lots(kept_transfers(_tables(spark, root), out or work_dir(spark, "open_token_lots")))


def time_weighted_balances(spark: SparkSession, root: str, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Average balance of each wallet from ``start`` up to ``end``, weighted by time.

    Without them, a network's period runs from the first moment of its first
    day with a block to that of its last.
    """
    t = _tables(spark, root)
    periods = holdings.whole_days(t.chain_blocks)
    for name, instant in (("start", start), ("end", end)):
        if instant is not None:
            periods = periods.withColumn(name, F.lit(int(instant.timestamp())).cast("long"))
    return holdings.time_weighted_balances(transfers_of(t), periods)


def funds_trace(spark: SparkSession, root: str, seeds: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Wallets that funds of ``seeds(network, address)`` can have reached; by default each network's first sender."""
    return trace_funds(transfers_of(_tables(spark, root)), out or work_dir(spark, "funds_trace"), seeds)


def token_swaps(spark: SparkSession, root: str) -> DataFrame:
    """Trades: wallets that exchanged one token for another within a transaction."""
    return activity.token_swaps(transfers_of(_tables(spark, root)))


def holder_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How unevenly each token is held."""
    return holdings.holder_concentration(balances.wallet_balances(deltas_of(_tables(spark, root))))


def reference_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run both token jobs and check every token, account and block their stored tables refer to."""
    t = _tables(spark, root)
    out = out or work_dir(spark, "reference_audit")
    up = run_transfer_index(spark, root, os.path.join(out, "upstream"))
    down = run_composed_balances(spark, up["transfer"], up["token"], os.path.join(out, "balances"))
    read = {name: spark.read.parquet(path) for name, path in (up | {k: down[k] for k in ("transfer_record", "wallet_balance")}).items()
            if name not in ("transfer_log", "quarantine", "config_rejects")}
    read["balance_checkpoint"] = balances.unique_checkpoint(t.balance_checkpoint)
    references = {f"{name}.token": (read[name], "token") for name in (
        "transfer", "transfer_data", "account_balance", "transfer_stats", "transfer_record", "wallet_balance", "balance_checkpoint")}
    references |= {name: (read[name.split(".")[0]], "account") for name in (
        "transfer.from_address", "transfer.to_address", "transfer_data.account", "account_balance.account")}
    references["transfer.block_hash"] = (read["transfer"], "block")
    entities = {"token": read["token"].select("network", F.col("token").alias("value")),
                "account": read["account"].select("network", F.col("account").alias("value")),
                "block": bk.block_entities(t.chain_blocks).select("network", F.col("id").alias("value"))}
    return quality.reference_report(references, entities)

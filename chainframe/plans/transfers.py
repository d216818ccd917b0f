"""The transfer job and the transfer-derived tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainframe.functions.keys import series_id
from chainframe.operators import activity, balances, transfers as tr
from chainframe.operators.blocks import heads
from chainframe.session import work_dir
from chainframe.sources.registry import rejected_config_lines, token_registry
from chainframe.sources.store import append_immutable, stored, write_table
from chainframe.sources.tables import ChainTables


def _tables(spark: SparkSession, root: str) -> ChainTables:
    return ChainTables(spark, root)


def registry_of(t: ChainTables) -> DataFrame:
    return token_registry(t.token_config)


def transfers_of(t: ChainTables) -> DataFrame:
    """The transfer table of the raw tables, as a plan (nothing written)."""
    return tr.transfers(t.chain_logs, t.chain_blocks, registry_of(t), t.transfer_topic())


def kept_transfers(t: ChainTables, out: str) -> DataFrame:
    """The transfer table stored once under ``out``, for jobs that read it several times."""
    return stored(transfers_of(t), os.path.join(out, "transfer"))


def deltas_of(t: ChainTables) -> DataFrame:
    return tr.balance_deltas(transfers_of(t))


# ---- the whole transfer job -------------------------------------------------

def run_transfer_index(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Decode, store and roll up ERC-20 transfers of every configured token.

    One scan of the logs feeds one partitioned write: ``status=transfer`` is
    the transfer table and ``status=quarantine`` holds malformed candidates.
    Every other table (deltas, accounts, tokens, rollups) is derived from
    that stored table, never from the logs again.
    """
    t = _tables(spark, root)
    registry = registry_of(t)
    paths = {name: os.path.join(out, name) for name in (
        "config_rejects", "transfer_log", "transfer", "quarantine", "transfer_data", "account", "token",
        "transfer_stats", "account_balance")}
    write_table(rejected_config_lines(t.token_config), paths["config_rejects"])

    classified = tr.tracked_candidates(t.chain_logs, registry, t.transfer_topic())
    staged = classified.join(tr.block_times(t.chain_blocks), on=["network", "block_number"], how="left").select(
        F.when(F.col("reason").isNull(), F.lit("transfer")).otherwise(F.lit("quarantine")).alias("status"),
        "network", "block_number", "log_index", "address", "symbol", "decimals", "block_hash", "tx_hash",
        "block_time", "value", "reason",
        *[F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in ("topic1", "topic2", "topic3", "data")],
        F.when(F.col("reason").isNull(), F.col("topic1")).alias("_t1"),
        F.when(F.col("reason").isNull(), F.col("topic2")).alias("_t2"),
    )
    write_table(staged, paths["transfer_log"], partition_by=["status"])

    log = spark.read.parquet(paths["transfer_log"])
    transfers_df = stored_transfers(log)
    write_table(transfers_df, paths["transfer"])
    write_table(log.where(F.col("status") == "quarantine").select(
        "network", "block_number", "log_index", "address", "tx_hash", "reason",
        "topic1", "topic2", "topic3", "data"), paths["quarantine"])

    transfer_table = spark.read.parquet(paths["transfer"])
    deltas = tr.balance_deltas(transfer_table)
    write_table(deltas, paths["transfer_data"])
    write_table(tr.accounts_first_seen(transfer_table), paths["account"])
    write_table(tr.active_tokens(log), paths["token"])
    bucket_heads = heads(t.chain_blocks)
    write_table(activity.transfer_stats(transfer_table, bucket_heads), paths["transfer_stats"], ["interval"])
    write_table(balances.account_balance_history(spark.read.parquet(paths["transfer_data"]), bucket_heads),
                paths["account_balance"], ["interval"])
    return paths


def extend_transfer_tables(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Append the transfers and active tokens that ``out`` does not hold yet, for jobs that stream those tables."""
    t = _tables(spark, root)
    paths = {name: os.path.join(out, name) for name in ("transfer", "token")}
    append_immutable(spark, transfers_of(t), paths["transfer"], tr.LOG_KEY)
    append_immutable(spark, active_tokens(spark, root), paths["token"], ["network", "token"])
    return paths


def stored_transfers(log: DataFrame) -> DataFrame:
    """Transfer rows from the staged candidate table."""
    ok = log.where(F.col("status") == "transfer")
    return ok.select(
        "network", series_id("block_number", "log_index").alias("id"),
        F.timestamp_seconds("block_time").alias("timestamp"),
        F.col("address").alias("token"),
        F.substring("_t1", 13, 20).alias("from_address"),
        F.substring("_t2", 13, 20).alias("to_address"),
        "value", "block_number", "log_index", "block_hash", F.col("tx_hash").alias("transaction_hash"))


def erc20_transfer_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the whole transfer job and return the stored transfer table."""
    out = out or work_dir(spark, "erc20_transfer_index")
    paths = run_transfer_index(spark, root, out)
    return spark.read.parquet(paths["transfer"]).select(*tr.TRANSFER_COLUMNS)


# ---- single tables as plans -------------------------------------------------

def token_registry_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The parsed token registry of every network; config lines that do not parse are stored in ``out``."""
    t = _tables(spark, root)
    write_table(rejected_config_lines(t.token_config), out or work_dir(spark, "config_rejects"))
    return registry_of(t).select(
        "network", "address", "name", "start_block", "symbol", "decimals")


def decode_transfer_logs(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return tr.decode_transfer_logs(t.chain_logs, t.transfer_topic())


def malformed_transfer_logs(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return tr.malformed_transfer_logs(t.chain_logs, t.transfer_topic())


def balance_deltas(spark: SparkSession, root: str) -> DataFrame:
    return deltas_of(_tables(spark, root))


def accounts_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return tr.accounts_first_seen(transfers_of(_tables(spark, root)))


def active_tokens(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    candidates = tr.route_logs(tr.transfer_topic_logs(t.chain_logs, t.transfer_topic()), registry_of(t))
    return tr.active_tokens(candidates)


def transfer_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return activity.transfer_stats(transfers_of(t), heads(t.chain_blocks))


def account_balance_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the closing balances, hours and days in folders of their own, and return them."""
    t = _tables(spark, root)
    out = out or work_dir(spark, "account_balance_history")
    history = balances.account_balance_history(deltas_of(t), heads(t.chain_blocks))
    write_table(history, out, ["interval"])
    return spark.read.parquet(out).select(*history.columns)


def transfers_with_tokens(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return activity.transfers_with_tokens(transfers_of(t), registry_of(t))


def transfer_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the records that ``out`` does not hold yet and return all stored ones; a stored id is never rewritten."""
    out = out or work_dir(spark, "transfer_records")
    append_immutable(spark, tr.transfer_records(transfers_of(_tables(spark, root))), out, ["network", "id"])
    return spark.read.parquet(out)


def transfer_record_collisions(spark: SparkSession, root: str) -> DataFrame:
    return tr.transfer_record_collisions(transfers_of(_tables(spark, root)))


def wide_token_totals(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return tr.wide_token_totals(t.chain_logs, t.transfer_topic())


def wide_wallet_balances(spark: SparkSession, root: str) -> DataFrame:
    """Exact balances at every contract, configured or not, of any number of digits."""
    t = _tables(spark, root)
    return tr.wide_wallet_balances(t.chain_logs, t.transfer_topic())


def untracked_transfer_contracts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return tr.untracked_transfer_contracts(t.chain_logs, registry_of(t), t.transfer_topic())

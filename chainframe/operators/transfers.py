"""ERC-20 transfers from raw event logs.

The plan for all tracked tokens is one scan of the logs: a pushed-down
literal filter on the Transfer topic, a join with the registry that the planner broadcasts
because the registry is a few config lines, then copy removal on the log key
and native decoding of topics and data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainframe.functions.amounts import carry_limbs, limb_sums, uint256_string
from chainframe.functions.decode import below_1e38, decode_amount, topic_address, transfer_defect
from chainframe.functions.keys import series_id
from chainframe.schemas import AMOUNT
from chainframe.sources.tables import lit_bytes

LOG_KEY = ["network", "block_number", "log_index"]

TRANSFER_COLUMNS = [
    "network", "id", "timestamp", "token", "from_address", "to_address", "value",
    "block_number", "log_index", "block_hash", "transaction_hash",
]


def unique_logs(logs: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: rows equal in the log key are copies."""
    return logs.dropDuplicates(LOG_KEY)


def unique_logs_by_block(logs: DataFrame) -> DataFrame:
    """Copies collapsed after one shuffle on (network, block_number).

    That partitioning also satisfies the join with the block table on
    (network, block_number), so the logs cross the network once for both
    steps.  A block holds at most a few thousand logs, so no partition can
    grow hot from it.
    """
    return logs.repartition("network", "block_number").dropDuplicates(LOG_KEY)


def transfer_topic_logs(logs: DataFrame, topic: bytes) -> DataFrame:
    """Logs whose topic0 is the Transfer topic (a literal, pushed to the scan)."""
    return logs.where(F.col("topic0") == lit_bytes(topic))


def route_logs(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Logs of configured tokens at or after each token's start block, tagged with the token.

    The registry join is an equi-join on (network, address) with the start
    block as a residual condition, whatever the size of the registry.
    """
    reg = registry.select("network", "address", "start_block", "symbol", "decimals")
    routed = logs.join(reg, on=["network", "address"], how="inner")
    return routed.where(F.col("block_number") >= F.col("start_block")).drop("start_block")


def classify_candidates(candidates: DataFrame) -> DataFrame:
    """Decode candidate Transfer logs; ``reason`` names the first defect, null when well formed.

    A candidate whose value does not fit decimal(38,0) gets the reason ``value``.
    """
    defect = transfer_defect()
    value = decode_amount("data")
    reason = F.coalesce(defect, F.when(value.isNull(), F.lit("value")))
    return candidates.select(
        "*",
        reason.alias("reason"),
        F.when(defect.isNull(), value).alias("value"),
    )


def block_times(blocks: DataFrame) -> DataFrame:
    """(network, block_number, block_time) of every delivered block, copies collapsed."""
    return (blocks.where(F.col("timestamp").isNotNull() & F.col("number").isNotNull())
            .select("network", F.col("number").alias("block_number"), F.col("timestamp").alias("block_time"))
            .dropDuplicates(["network", "block_number"]))


def shape_transfers(classified: DataFrame, blocks: DataFrame) -> DataFrame:
    """Well-formed candidates as transfer rows, each with its block's UTC time."""
    return attach_block_time(classified, block_times(blocks))


def attach_block_time(classified: DataFrame, times: DataFrame) -> DataFrame:
    """Well-formed candidates as transfer rows, timed from a (network, block_number, block_time) table."""
    good = classified.where(F.col("reason").isNull())
    return _transfer_rows(good.join(times, on=["network", "block_number"], how="left"))


def untimed_transfers(classified: DataFrame) -> DataFrame:
    """Well-formed candidates as transfer rows without a time, for jobs that go by block number."""
    return _transfer_rows(classified.where(F.col("reason").isNull()).withColumn("block_time", F.lit(None).cast("long")))


def _transfer_rows(timed: DataFrame) -> DataFrame:
    return timed.select(
        "network",
        series_id("block_number", "log_index").alias("id"),
        F.timestamp_seconds("block_time").alias("timestamp"),
        F.col("address").alias("token"),
        topic_address("topic1").alias("from_address"),
        topic_address("topic2").alias("to_address"),
        F.col("value").cast(AMOUNT).alias("value"),
        "block_number", "log_index", "block_hash",
        F.col("tx_hash").alias("transaction_hash"),
    )


def tracked_candidates(logs: DataFrame, registry: DataFrame, topic: bytes) -> DataFrame:
    """Classified Transfer-topic logs of configured tokens, copies collapsed."""
    return classify_candidates(unique_logs_by_block(route_logs(transfer_topic_logs(logs, topic), registry)))


def transfers(logs: DataFrame, blocks: DataFrame, registry: DataFrame, topic: bytes) -> DataFrame:
    """One row per well-formed Transfer log of a configured token."""
    return shape_transfers(tracked_candidates(logs, registry, topic), blocks)


def quarantine(classified: DataFrame) -> DataFrame:
    """Malformed candidates, kept aside with their reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "network", "block_number", "log_index", "address", "tx_hash", "reason",
        "topic1", "topic2", "topic3", "data")


def balance_deltas(transfers_df: DataFrame) -> DataFrame:
    """Two signed rows per transfer: side 0 debits the sender, side 1 credits the receiver.

    Negation is written ``0 - value``, which stays exact at 38 digits.
    """
    sides = F.inline(F.array(
        F.struct(F.lit(0).alias("side"), F.col("from_address").alias("account"),
                 (F.lit(0) - F.col("value")).cast(AMOUNT).alias("delta")),
        F.struct(F.lit(1).alias("side"), F.col("to_address").alias("account"),
                 F.col("value").cast(AMOUNT).alias("delta")),
    ))
    exploded = transfers_df.select("network", "block_number", "log_index", "timestamp", "token", sides)
    return exploded.select(
        "network",
        series_id("block_number", F.col("log_index") * 2 + F.col("side")).alias("id"),
        "block_number", "timestamp", "token", "account", "delta",
    )


def transfer_endpoints(transfers_df: DataFrame) -> DataFrame:
    """Senders and receivers as rows, duplicates kept, from one pass over the transfers."""
    return transfers_df.select(
        "network", "token", "block_number",
        F.explode(F.array("from_address", "to_address")).alias("account"))


def accounts_first_seen(transfers_df: DataFrame) -> DataFrame:
    """One row per wallet on either side of a transfer, with its first block."""
    return (transfer_endpoints(transfers_df).groupBy("network", "account")
            .agg(F.min("block_number").alias("first_block")))


def active_tokens(candidates: DataFrame) -> DataFrame:
    """Configured tokens with at least one Transfer-topic log since their start block."""
    return (candidates.groupBy("network", F.col("address").alias("token"), "symbol", "decimals")
            .agg(F.min("block_number").alias("first_block")))


def transfer_records(transfers_df: DataFrame) -> DataFrame:
    """Records keyed by transaction hash; the transaction's last transfer wins.

    The top-1 filter lets Spark keep one row per key on the map side before
    the shuffle, so a transaction with many transfers costs no more.
    """
    w = Window.partitionBy("network", "transaction_hash").orderBy(
        F.desc("block_number"), F.desc("log_index"))
    last = transfers_df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return last.select(
        "network", F.col("transaction_hash").alias("id"), "token", "from_address", "to_address",
        "value", "block_number", "transaction_hash")


def transfer_record_collisions(transfers_df: DataFrame) -> DataFrame:
    """Transactions with several transfers, whose records collide under a hash-only key."""
    per_tx = transfers_df.groupBy("network", "transaction_hash").agg(
        F.count(F.lit(1)).alias("transfers"), F.countDistinct("token").alias("tokens"))
    return per_tx.where(F.col("transfers") >= 2).withColumn("lost", F.col("transfers") - 1)


def well_formed_transfer_logs(logs: DataFrame, topic: bytes) -> DataFrame:
    """Every decodable Transfer-topic log of any contract, copies collapsed.

    Copies are identical rows, so the defect test runs before copy removal:
    malformed logs, whose payloads can be large, never enter the shuffle.
    """
    return unique_logs(transfer_topic_logs(logs, topic).where(transfer_defect().isNull()))


def decode_transfer_logs(logs: DataFrame, topic: bytes) -> DataFrame:
    """Decoded Transfer logs of every contract with the exact 256-bit value as digits."""
    ok = well_formed_transfer_logs(logs, topic)
    return ok.select(
        "network", "block_number", "log_index", "address",
        topic_address("topic1").alias("from_address"),
        topic_address("topic2").alias("to_address"),
        uint256_string("data", decode_amount("data")).alias("value"),
    )


def malformed_transfer_logs(logs: DataFrame, topic: bytes) -> DataFrame:
    """Transfer-topic logs that cannot be decoded, with the first failing test."""
    reason = transfer_defect()
    flagged = (transfer_topic_logs(logs, topic)
               .select("network", "block_number", "log_index", "address", "tx_hash", reason.alias("reason"))
               .where(F.col("reason").isNotNull()))
    return unique_logs(flagged)


def wide_token_totals(logs: DataFrame, topic: bytes) -> DataFrame:
    """Exact transfer totals per contract, beyond 2^256 if need be."""
    ok = well_formed_transfer_logs(logs, topic)
    sums = ok.groupBy("network", "address").agg(F.count(F.lit(1)).alias("transfers"), *limb_sums("data"))
    return sums.select("network", "address", "transfers", carry_limbs().alias("total_value"))


def untracked_transfer_contracts(logs: DataFrame, registry: DataFrame, topic: bytes) -> DataFrame:
    """Contracts emitting decodable Transfer logs without being configured on their network."""
    ok = well_formed_transfer_logs(logs, topic)
    untracked = ok.join(registry.select("network", "address"), on=["network", "address"], how="left_anti")
    return untracked.groupBy("network", "address").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.countDistinct(topic_address("topic1")).alias("senders"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        F.count_if(~below_1e38("data")).alias("oversized"),
    )


def wide_wallet_balances(logs: DataFrame, topic: bytes) -> DataFrame:
    """Exact signed balance of every wallet at every contract with decodable Transfer logs.

    Each transfer credits its receiver and debits its sender in four 64-bit
    places that add up on their own; a busy wallet is pre-summed in every task.
    """
    sides = F.explode(F.array(F.struct(topic_address("topic1").alias("address"), F.lit(-1).alias("sign")),
                              F.struct(topic_address("topic2").alias("address"), F.lit(1).alias("sign"))))
    moves = well_formed_transfer_logs(logs, topic).select(
        "network", F.col("address").alias("token"), "block_number", "data", sides.alias("_side"))
    sums = moves.groupBy("network", "token", F.col("_side.address").alias("address")).agg(
        F.max("block_number").alias("last_updated_block"), *limb_sums("data", sign=F.col("_side.sign")))
    return sums.select("network", "token", "address", carry_limbs().alias("balance"), "last_updated_block")

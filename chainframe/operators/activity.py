"""Token and network activity reports built on the transfer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainframe.functions.amounts import scaled_string
from chainframe.functions.time import epoch_day
from chainframe.operators.rollup import Agg, rollup_intervals
from chainframe.schemas import AMOUNT, ZERO_ADDRESS
from chainframe.sources.tables import lit_bytes

TRANSFER_AGGS = [Agg("count", "count"), Agg("total_value", "sum", "value")]


def _day(ts: str = "timestamp"):
    return epoch_day(F.unix_seconds(ts))


def transfer_stats(transfers_df: DataFrame, bucket_heads: DataFrame) -> DataFrame:
    """Hourly and daily transfer count and summed raw value per token, closed buckets only."""
    series = (transfers_df.where(F.col("timestamp").isNotNull())
              .select("network", "token", "value", "id", F.unix_seconds("timestamp").alias("seconds")))
    out = rollup_intervals(series, ["network", "token"], TRANSFER_AGGS, heads=bucket_heads, head_keys=["network"])
    return out.select("network", "interval", "timestamp", "token", "count", "total_value")


def daily_token_activity(transfers_df: DataFrame) -> DataFrame:
    """Per token and UTC day: transfers, volume, distinct senders, receivers and active accounts.

    Instead of three distinct counts (which Spark would expand into three
    copies of every row), each (token, day, address) is first reduced to its
    roles, then the roles are counted.
    """
    timed = transfers_df.where(F.col("timestamp").isNotNull()).select(
        "network", "token", _day().alias("day"), "value", "from_address", "to_address")
    sides = timed.select("network", "token", "day", F.inline(F.array(
        F.struct(F.col("from_address").alias("address"), F.lit(0).alias("side"), F.col("value").alias("value")),
        F.struct(F.col("to_address").alias("address"), F.lit(1).alias("side"),
                 F.lit(None).cast(AMOUNT).alias("value")))))
    roles = sides.groupBy("network", "token", "day", "address").agg(
        F.max((F.col("side") == 0).cast("int")).alias("_sender"),
        F.max((F.col("side") == 1).cast("int")).alias("_receiver"),
        F.count_if(F.col("side") == 0).alias("_sent"),
        F.sum("value").alias("_volume"))
    return roles.groupBy("network", "token", "day").agg(
        F.sum("_sent").alias("transfers"),
        F.sum("_volume").cast(AMOUNT).alias("volume"),
        F.sum("_sender").cast("long").alias("senders"),
        F.sum("_receiver").cast("long").alias("receivers"),
        F.count(F.lit(1)).alias("active_accounts"))


def approx_daily_active_accounts(transfers_df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct active wallets per token and day from mergeable HLL sketches.

    Sketches with ``lg_k = 14`` carry about 0.8% relative error and hold
    small sets exactly; they can also be stored and merged into weeks or
    months without rereading the transfers.
    """
    timed = transfers_df.where(F.col("timestamp").isNotNull())
    sides = timed.select("network", "token", _day().alias("day"),
                         F.explode(F.array("from_address", "to_address")).alias("address"))
    sketches = sides.groupBy("network", "token", "day").agg(F.hll_sketch_agg("address", lg_k).alias("_sketch"))
    return sketches.select("network", "token", "day",
                           F.round(F.hll_sketch_estimate("_sketch")).cast("long").alias("active_accounts"))


def approx_transfer_value_quantiles(transfers_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of raw transfer value per token and day (values as doubles)."""
    timed = transfers_df.where(F.col("timestamp").isNotNull())
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = timed.groupBy("network", "token", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("transfers"), q.alias("_q"))
    return agg.select("network", "token", "day", "transfers",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def counterparty_flows(transfers_df: DataFrame) -> DataFrame:
    """Flow per token between each ordered pair of wallets."""
    return transfers_df.groupBy("network", "token", "from_address", "to_address").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("value").cast(AMOUNT).alias("total_value"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"))


def wallet_activity_summary(transfers_df: DataFrame) -> DataFrame:
    """Per wallet: transfers sent and received, tokens touched, first and last block.

    Reduced per (wallet, token) first, so the distinct token count needs no
    row expansion and a hot wallet is pre-summed on the map side.
    """
    sides = transfers_df.select("network", "token", "block_number", F.inline(F.array(
        F.struct(F.col("from_address").alias("account"), F.lit(1).alias("_s"), F.lit(0).alias("_r")),
        F.struct(F.col("to_address").alias("account"), F.lit(0).alias("_s"), F.lit(1).alias("_r")))))
    per_token = sides.groupBy("network", "account", "token").agg(
        F.sum("_s").alias("_sent"), F.sum("_r").alias("_received"),
        F.min("block_number").alias("_first"), F.max("block_number").alias("_last"))
    return per_token.groupBy("network", "account").agg(
        F.sum("_sent").cast("long").alias("sent"),
        F.sum("_received").cast("long").alias("received"),
        F.count(F.lit(1)).alias("tokens"),
        F.min("_first").alias("first_block"),
        F.max("_last").alias("last_block"))


def transfer_value_histogram(transfers_df: DataFrame) -> DataFrame:
    """Transfers per token bucketed by the number of decimal digits of the value."""
    digits = F.when(F.col("value") == 0, F.lit(0)).otherwise(F.length(F.col("value").cast("string")))
    return transfers_df.groupBy("network", "token", digits.cast("int").alias("digits")).agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("value").cast(AMOUNT).alias("total_value"))


def trailing_week_volume(transfers_df: DataFrame) -> DataFrame:
    """Seven-day trailing transfer count and volume per token for every day of its active span.

    Daily totals are laid on a per-token calendar; the trailing sum is a
    range window of six days back over one row per day.
    """
    timed = transfers_df.where(F.col("timestamp").isNotNull())
    daily = timed.groupBy("network", "token", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_v"))
    span = daily.groupBy("network", "token").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    calendar = span.select("network", "token", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    filled = calendar.join(daily, on=["network", "token", "day"], how="left").withColumn(
        "_d", F.unix_date("day"))
    w = Window.partitionBy("network", "token").orderBy("_d").rangeBetween(-6, 0)
    return filled.select(
        "network", "token", "day",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("long").alias("transfers_7d"),
        F.coalesce(F.sum("_v").over(w), F.lit(0)).cast(AMOUNT).alias("volume_7d"))


def transfers_with_tokens(transfers_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Each transfer with its token's symbol and decimals, and the value scaled exactly."""
    reg = registry.select("network", F.col("address").alias("token"), "symbol", "decimals")
    joined = transfers_df.join(reg, on=["network", "token"], how="inner")
    return joined.select("network", "block_number", "log_index", "token", "symbol", "decimals", "value",
                         scaled_string("value", "decimals").alias("amount"))


def event_topic_counts(unique_logs: DataFrame, block_table: DataFrame, topics: DataFrame) -> DataFrame:
    """Daily log counts per network and event, named from the known topics.

    Logs are first counted per block, event and contract (a busy contract
    emits many alike logs per block), so the day join sees far fewer rows.
    """
    days = block_table.select("network", F.col("number").alias("block_number"),
                              epoch_day("timestamp").alias("day"))
    names = topics.select("topic0", F.col("name").alias("_name"))
    per_block = unique_logs.groupBy("network", "block_number", "topic0", "address").agg(
        F.count(F.lit(1)).alias("_n"))
    dated = per_block.join(days, on=["network", "block_number"], how="left")
    named = dated.join(names, on="topic0", how="left")
    event = F.when(F.col("topic0").isNull(), F.lit("anonymous")).otherwise(F.coalesce("_name", F.lit("unknown")))
    return named.groupBy("network", "day", event.alias("event")).agg(
        F.sum("_n").alias("logs"), F.countDistinct("address").alias("contracts"))


def hourly_network_activity(unique_logs: DataFrame, block_table: DataFrame, transfers_df: DataFrame) -> DataFrame:
    """Per network and UTC hour: blocks, logs, tracked transfers and gas.

    Logs and transfers are counted per block before they meet the block
    table, so the join sees one row per block, not one per log.
    """
    hour = (F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(3600)))
    blocks = block_table.select("network", "number", hour.alias("_h"), "gas_used")
    per_block = blocks.groupBy("network", "_h").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum("gas_used").cast(AMOUNT).alias("gas_used"),
        F.max("gas_used").alias("max_gas_used"))
    block_hours = blocks.select("network", "number", "_h")
    logs = (unique_logs.groupBy("network", F.col("block_number").alias("number")).agg(F.count(F.lit(1)).alias("_n"))
            .join(block_hours, on=["network", "number"], how="inner")
            .groupBy("network", "_h").agg(F.sum("_n").alias("logs")))
    transfers = (transfers_df.groupBy("network", F.col("block_number").alias("number"))
                 .agg(F.count(F.lit(1)).alias("_n"))
                 .join(block_hours, on=["network", "number"], how="inner")
                 .groupBy("network", "_h").agg(F.sum("_n").alias("transfers")))
    out = (per_block.join(logs, on=["network", "_h"], how="left")
           .join(transfers, on=["network", "_h"], how="left"))
    return out.select("network", F.timestamp_seconds("_h").alias("hour"), "blocks",
                      F.coalesce("logs", F.lit(0)).alias("logs"),
                      F.coalesce("transfers", F.lit(0)).alias("transfers"),
                      "gas_used", "max_gas_used")


def network_summary(block_table: DataFrame, all_networks: DataFrame, unique_logs: DataFrame,
                    transfers_df: DataFrame, tokens: DataFrame, accounts: DataFrame) -> DataFrame:
    """One overview row per network with blocks: ranges, times and counts (0 when none)."""
    blocks = block_table.groupBy("network").agg(
        F.count(F.lit(1)).alias("blocks"), F.min("number").alias("first_number"),
        F.max("number").alias("last_number"),
        F.timestamp_seconds(F.min("timestamp")).alias("first_time"),
        F.timestamp_seconds(F.max("timestamp")).alias("last_time"))
    counts = [
        unique_logs.groupBy("network").agg(F.count(F.lit(1)).alias("logs")),
        transfers_df.groupBy("network").agg(F.count(F.lit(1)).alias("transfers")),
        tokens.groupBy("network").agg(F.count(F.lit(1)).alias("active_tokens")),
        accounts.groupBy("network").agg(F.count(F.lit(1)).alias("accounts")),
    ]
    out = all_networks.join(blocks, on="network", how="left")
    for c in counts:
        out = out.join(c, on="network", how="left")
    return out.select(
        "network", F.coalesce("blocks", F.lit(0)).alias("blocks"), "first_number", "last_number",
        "first_time", "last_time",
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("logs", "transfers", "active_tokens", "accounts")])


def token_summary(transfers_df: DataFrame, registry: DataFrame, balances: DataFrame) -> DataFrame:
    """One row per token with transfers: symbol, count, volume, holders, net minted supply, block range."""
    zero = F.lit(bytearray(ZERO_ADDRESS))
    per_token = transfers_df.groupBy("network", "token").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("value").cast(AMOUNT).alias("volume"),
        (F.sum(F.when(F.col("from_address") == zero, F.col("value")).otherwise(F.lit(0)))
         - F.sum(F.when(F.col("to_address") == zero, F.col("value")).otherwise(F.lit(0)))).cast(AMOUNT).alias("supply"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"))
    holders = balances.where(F.col("balance") > 0).groupBy("network", "token").agg(
        F.count(F.lit(1)).alias("holders"))
    reg = registry.select("network", F.col("address").alias("token"), "symbol")
    out = per_token.join(reg, on=["network", "token"], how="left").join(holders, on=["network", "token"], how="left")
    return out.select("network", "token", "symbol", "transfers", "volume",
                      F.coalesce("holders", F.lit(0)).cast("long").alias("holders"),
                      "supply", "first_block", "last_block")


def token_swaps(transfers_df: DataFrame) -> DataFrame:
    """Wallets that gave exactly one token and got exactly one other in the same transaction, with both amounts.

    What a wallet only passes on cancels out; the zero address never swaps.
    One shuffle on transaction and wallet serves both groupings.
    """
    trade = ["network", "block_number", "transaction_hash", "address"]
    sides = F.explode(F.array(
        F.struct(F.col("from_address").alias("address"), (F.lit(0) - F.col("value")).cast(AMOUNT).alias("change")),
        F.struct(F.col("to_address").alias("address"), F.col("value").alias("change"))))
    moves = transfers_df.select("network", "block_number", "transaction_hash", "timestamp", "token", sides.alias("_s")).select(
        "network", "block_number", "transaction_hash", "timestamp", "token", "_s.*")
    nets = (moves.where(F.col("address") != lit_bytes(ZERO_ADDRESS)).repartition(*trade).groupBy(*trade, "token")
            .agg(F.sum("change").cast(AMOUNT).alias("net"), F.max("timestamp").alias("timestamp")))
    sold, bought = F.col("net") < 0, F.col("net") > 0
    return (nets.groupBy(*trade).agg(
        F.max("timestamp").alias("timestamp"), F.count_if(sold).alias("_sold"), F.count_if(bought).alias("_bought"),
        F.max(F.when(sold, F.struct("token", "net"))).alias("_s"), F.max(F.when(bought, F.struct("token", "net"))).alias("_b"))
        .where((F.col("_sold") == 1) & (F.col("_bought") == 1))
        .select(*trade, "timestamp", F.col("_s.token").alias("sold_token"), (F.lit(0) - F.col("_s.net")).cast(AMOUNT).alias("sold"),
                F.col("_b.token").alias("bought_token"), F.col("_b.net").alias("bought")))

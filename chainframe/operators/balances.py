"""Balance ledgers: current balances, history, checkpoints and holders.

Addition commutes, so the per-transfer debit-then-credit loop of an indexer
becomes one grouped sum per (network, token, wallet) with map-side partial
aggregation: a hot wallet (an exchange, the zero address) is pre-summed in
every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainframe.functions.keys import wallet_key
from chainframe.functions.time import bucket_start, epoch_day
from chainframe.schemas import AMOUNT, ZERO_ADDRESS

BALANCE_KEY = ["network", "token", "address"]


def wallet_balances(deltas: DataFrame) -> DataFrame:
    """Current raw balance and last-changed block per token and wallet.

    Starts from zero and may go negative; a self-transfer nets to zero but
    still moves ``last_updated_block``; zero balances keep their row.
    """
    agg = deltas.groupBy("network", "token", F.col("account").alias("address")).agg(
        F.sum("delta").cast(AMOUNT).alias("balance"), F.max("block_number").alias("last_updated_block"))
    return agg.select("network", wallet_key("token", "address").alias("id"), "token", "address",
                      "balance", "last_updated_block")


def mirror_tokens(tokens: DataFrame) -> DataFrame:
    """Token copies for the downstream balance job: id, symbol, decimals."""
    return tokens.select("network", F.col("token").alias("id"), "symbol", "decimals")


def unique_checkpoint(checkpoint: DataFrame) -> DataFrame:
    """Stored balances with repeated rows collapsed (rows equal in the key are copies)."""
    return checkpoint.dropDuplicates(BALANCE_KEY)


def checkpoint_blocks(checkpoint: DataFrame) -> DataFrame:
    """The block each network's stored state covers."""
    return checkpoint.groupBy("network").agg(F.max("checkpoint_block").alias("checkpoint_block"))


def blocks_before(checkpoint: DataFrame, start_blocks: DataFrame | None) -> DataFrame:
    """The last block that a job starting at ``start_blocks(network, start_block)`` leaves out, as ``checkpoint_block``.

    Networks without a row start at block 0.  Without ``start_blocks`` each
    network starts right after its stored ``checkpoint``.
    """
    if start_blocks is None:
        return checkpoint_blocks(checkpoint)
    return start_blocks.select("network", (F.col("start_block") - 1).alias("checkpoint_block"))


def deltas_after(deltas: DataFrame, cut: DataFrame) -> DataFrame:
    """Deltas, or other rows with a block number, after each network's ``checkpoint_block``; all of a network that has none.

    ``cut`` holds one row per network and is broadcast: a shuffle on the
    network alone would send a busy chain to one task.
    """
    return (deltas.join(F.broadcast(cut), on="network", how="left")
            .where(F.col("checkpoint_block").isNull() | (F.col("block_number") > F.col("checkpoint_block")))
            .drop("checkpoint_block"))


def resume_balances(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The balances that ``fresh`` deltas change: the stored ones plus the deltas.

    The deltas are summed per wallet first, so only touched wallets meet the
    stored table.
    """
    sums = wallet_balances(fresh)
    old = stored.select(*BALANCE_KEY, F.col("balance").alias("_old"))
    return sums.join(old, on=BALANCE_KEY, how="left").select(
        "network", "id", *BALANCE_KEY[1:], (F.coalesce("_old", F.lit(0)) + F.col("balance")).cast(AMOUNT).alias("balance"),
        "last_updated_block")


def reconcile_checkpoint(checkpoint: DataFrame, deltas: DataFrame) -> DataFrame:
    """Keys whose stored balance disagrees with the balance recomputed up to the checkpoint block."""
    stored = unique_checkpoint(checkpoint)
    cut = checkpoint_blocks(checkpoint)
    covered = (deltas.join(F.broadcast(cut), on="network", how="inner")
               .where(F.col("block_number") <= F.col("checkpoint_block")))
    computed = covered.select("network", "token", F.col("account").alias("address"),
                              F.lit(None).cast(AMOUNT).alias("_stored"), F.col("delta").alias("_computed"))
    kept = stored.select("network", "token", "address", F.col("balance").alias("_stored"),
                         F.lit(None).cast(AMOUNT).alias("_computed"))
    both = computed.unionByName(kept).groupBy(*BALANCE_KEY).agg(
        F.max("_stored").alias("stored_balance"), F.sum("_computed").cast(AMOUNT).alias("computed_balance"))
    diff = (F.coalesce("stored_balance", F.lit(0)) - F.coalesce("computed_balance", F.lit(0))).cast(AMOUNT)
    out = both.select(*BALANCE_KEY, "stored_balance", "computed_balance", diff.alias("difference"))
    return out.where(F.col("stored_balance").isNull() | F.col("computed_balance").isNull()
                     | (F.col("stored_balance") != F.col("computed_balance")))


def balances_at(deltas: DataFrame, instant) -> DataFrame:
    """Balances as of a UTC instant: deltas timed at or before it."""
    upto = deltas.where(F.col("timestamp").isNotNull() & (F.col("timestamp") <= F.lit(instant).cast("timestamp")))
    return wallet_balances(upto).drop("id")


def ranked_top(df: DataFrame, partition: list[str], value: str, k: int = 10) -> DataFrame:
    """Rows whose rank (1 + strictly larger values in the partition) is at most ``k``.

    Spark pushes the rank filter below the shuffle as a partial per-task
    limit, so a token with millions of holders ships at most ``k`` rows (plus
    ties) per map task.
    """
    w = Window.partitionBy(*partition).orderBy(F.desc(value))
    return df.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def top_token_holders(balances: DataFrame, k: int = 10) -> DataFrame:
    positive = balances.where(F.col("balance") > 0).select(*BALANCE_KEY, "balance")
    return ranked_top(positive, ["network", "token"], "balance", k)


def top_senders(transfers_df: DataFrame, k: int = 10) -> DataFrame:
    sent = transfers_df.groupBy("network", "token", F.col("from_address").alias("address")).agg(
        F.sum("value").cast(AMOUNT).alias("sent"), F.count(F.lit(1)).alias("transfers"))
    return ranked_top(sent, ["network", "token"], "sent", k)


def account_balance_history(deltas: DataFrame, bucket_heads: DataFrame) -> DataFrame:
    """Closing balance per account, token and closed bucket in which its balance changed.

    Deltas are summed per (account, token, hour) first (map-side combine),
    days are merged from hours, and the running balance is a window over
    those bucket rows of one account and token, so a busy wallet's window
    holds one row per active bucket, not one per transfer.
    """
    timed = deltas.where(F.col("timestamp").isNotNull()).select(
        "network", "token", "account", F.unix_seconds("timestamp").alias("_seconds"), "delta")
    hours = timed.groupBy("network", "token", "account", bucket_start("_seconds", 3600).alias("_bucket")).agg(
        F.sum("delta").alias("sum"))
    days = hours.groupBy("network", "token", "account", bucket_start("_bucket", 86400).alias("_bucket")).agg(
        F.sum("sum").alias("sum"))
    both = (hours.withColumn("interval", F.lit("hour")).withColumn("_d", F.lit(3600))
            .unionByName(days.withColumn("interval", F.lit("day")).withColumn("_d", F.lit(86400))))
    w = (Window.partitionBy("network", "interval", "token", "account").orderBy("_bucket")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = both.withColumn("balance", F.sum("sum").over(w).cast(AMOUNT))
    closed = running.join(F.broadcast(bucket_heads), on="network", how="inner").where(
        F.col("_bucket") + F.col("_d") <= F.col("head_time"))
    return closed.select("network", "interval", F.timestamp_seconds("_bucket").alias("timestamp"),
                         "token", "account", "balance")


def holder_counts_daily(deltas: DataFrame, bucket_heads: DataFrame) -> DataFrame:
    """Wallets with a positive balance at the end of each closed day, from each token's first day.

    Only changes of the positive/non-positive state are counted: each
    account's daily closing balance (window over its active days) turns into
    +1/-1 events, which are summed per token and day and accumulated over a
    calendar of that token's days.
    """
    timed = deltas.where(F.col("timestamp").isNotNull())
    daily = timed.groupBy("network", "token", "account", epoch_day(F.unix_seconds("timestamp")).alias("day")).agg(
        F.sum("delta").alias("_net"))
    w = (Window.partitionBy("network", "token", "account").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    closing = daily.withColumn("_bal", F.sum("_net").over(w))
    wp = Window.partitionBy("network", "token", "account").orderBy("day")
    pos = (F.col("_bal") > 0).cast("int")
    changes = closing.withColumn("_chg", pos - F.coalesce(F.lag(pos).over(wp), F.lit(0)))
    per_day = changes.groupBy("network", "token", "day").agg(F.sum("_chg").alias("_chg"))
    last_closed = bucket_heads.select("network", epoch_day(F.col("head_time") - F.lit(86400)).alias("_last_day"))
    span = (daily.groupBy("network", "token").agg(F.min("day").alias("_first_day"))
            .join(F.broadcast(last_closed), on="network", how="inner")
            .where(F.col("_first_day") <= F.col("_last_day")))
    calendar = span.select("network", "token", F.explode(F.sequence("_first_day", "_last_day")).alias("day"))
    wc = (Window.partitionBy("network", "token").orderBy("day")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = calendar.join(per_day, on=["network", "token", "day"], how="left")
    return filled.select("network", "token", "day",
                         F.sum(F.coalesce("_chg", F.lit(0))).over(wc).cast("long").alias("holders"))


def token_balance_changes(deltas: DataFrame, bucket_heads: DataFrame) -> DataFrame:
    """Wallets that became holders of a token or stopped holding it, per closed UTC day.

    A wallet holds a token while its balance is above zero; one that changes
    and changes back within a day gives no row.  Deltas are summed per wallet
    and day first, so a busy wallet's window holds one row per active day.
    """
    timed = deltas.where(F.col("timestamp").isNotNull())
    daily = timed.groupBy("network", "token", F.col("account").alias("address"),
                          epoch_day(F.unix_seconds("timestamp")).alias("day")).agg(F.sum("delta").alias("_net"))
    w = (Window.partitionBy(*BALANCE_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    closing = daily.withColumn("balance", F.sum("_net").over(w).cast(AMOUNT))
    holds = F.col("balance") > 0
    changed = closing.where(holds != (F.col("balance") - F.col("_net") > 0))
    closed = changed.join(F.broadcast(bucket_heads), on="network", how="inner").where(
        F.unix_date("day").cast("long") * 86400 + 86400 <= F.col("head_time"))
    return closed.select("network", "token", "day", "address", holds.alias("became_holder"), "balance")


def token_supply_daily(transfers_df: DataFrame, bucket_heads: DataFrame) -> DataFrame:
    """Daily minted and burned amounts and running supply, over closed days with transfers."""
    zero = F.lit(bytearray(ZERO_ADDRESS))
    timed = transfers_df.where(F.col("timestamp").isNotNull())
    daily = timed.groupBy("network", "token", epoch_day(F.unix_seconds("timestamp")).alias("day")).agg(
        F.sum(F.when(F.col("from_address") == zero, F.col("value")).otherwise(F.lit(0))).cast(AMOUNT).alias("minted"),
        F.sum(F.when(F.col("to_address") == zero, F.col("value")).otherwise(F.lit(0))).cast(AMOUNT).alias("burned"))
    w = (Window.partitionBy("network", "token").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = daily.withColumn("supply", F.sum(F.col("minted") - F.col("burned")).over(w).cast(AMOUNT))
    closed = running.join(F.broadcast(bucket_heads), on="network", how="inner").where(
        F.unix_date("day").cast("long") * 86400 + 86400 <= F.col("head_time"))
    return closed.select("network", "token", "day", "minted", "burned", "supply")


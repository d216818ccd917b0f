"""Events other than transfers: decoding any known event, and the approvals that still stand.

An event's canonical signature (``Staked(address,uint256,uint64)``) gives its
input types in order; ``event_topics`` says how many of them are indexed.
Indexed inputs sit in topic1 to topic3, the others in the 32-byte words of
``data``.  Each log is decoded by the types of its own event, so one plan
serves all events and a new one needs only a row in ``event_topics``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainframe.functions.amounts import uint256_string
from chainframe.functions.decode import decode_amount, topic_address, transfer_defect
from chainframe.operators.transfers import LOG_KEY, route_logs, unique_logs, unique_logs_by_block
from chainframe.schemas import AMOUNT
from chainframe.sources.tables import lit_bytes

TOPICS = ["topic1", "topic2", "topic3"]
APPROVAL_KEY = ["network", "token", "owner", "spender"]


def filter_contract(logs: DataFrame, address: bytes) -> DataFrame:
    """Logs emitted by one contract (a literal the Parquet scan can test)."""
    return logs.where(F.col("address") == lit_bytes(address))


def filter_event(logs: DataFrame, topic0: bytes) -> DataFrame:
    """Logs of one event type."""
    return logs.where(F.col("topic0") == lit_bytes(topic0))


def signature_types(signature) -> Column:
    """Input types of a canonical event signature, in order; an empty array when it has none."""
    inputs = F.regexp_extract(signature, r"\((.*)\)", 1)
    return F.when(F.trim(inputs) == "", F.array().cast("array<string>")).otherwise(F.split(inputs, r"\s*,\s*"))


def _event_defect() -> Column:
    """Why a log does not fit its event's shape, null when it does: the first wrong topic, or ``data``."""
    reason = F.when(F.coalesce(F.length("data"), F.lit(-1)) != F.col("data_words") * 32, F.lit("data"))
    for i, topic in reversed(list(enumerate(TOPICS, 1))):
        fits = F.when(F.col("indexed_inputs") >= i, F.coalesce(F.length(topic), F.lit(0)) == 32).otherwise(
            F.col(topic).isNull())
        reason = F.when(~fits, F.lit(topic)).otherwise(reason)
    return reason


def known_event_logs(logs: DataFrame, event_topics: DataFrame) -> DataFrame:
    """Logs of the known events with fixed-size inputs, each with its event and its first defect in ``reason``."""
    events = event_topics.where(F.col("data_words").isNotNull()).select(
        "topic0", F.col("name").alias("event"), signature_types("signature").alias("types"), "indexed_inputs", "data_words")
    return logs.join(events, "topic0").withColumn("reason", _event_defect())


def malformed_event_logs(logs: DataFrame, event_topics: DataFrame) -> DataFrame:
    """Logs of known events that do not have the event's shape, with the first defect."""
    bad = known_event_logs(logs, event_topics).where(F.col("reason").isNotNull())
    return unique_logs(bad.select(*LOG_KEY, "address", "tx_hash", "event", "reason", "topic0", *TOPICS, "data"))


def input_text(raw: Column, abi_type: Column) -> Column:
    """A 32-byte input as text: unsigned numbers as exact digits, addresses and other types as hex."""
    def hexed(b: Column) -> Column:
        return F.concat(F.lit("0x"), F.lower(F.hex(b)))

    return (F.when(abi_type.startswith("uint"), uint256_string(raw, decode_amount(raw)))
            .when(abi_type == "address", hexed(topic_address(raw))).otherwise(hexed(raw)))


def decode_known_events(logs: DataFrame, event_topics: DataFrame) -> DataFrame:
    """One row per well-formed log and input of every known event with fixed-size inputs.

    Copies of a log are identical, so malformed ones go before copy removal
    and the inputs are unfolded after it: each log crosses the network once.
    """
    good = known_event_logs(logs, event_topics).where(F.col("reason").isNull())
    one = unique_logs(good.select(*LOG_KEY, "address", "event", "types", "indexed_inputs", *TOPICS, "data"))
    inputs = one.select(*LOG_KEY, "address", "event", "indexed_inputs", *TOPICS, "data",
                        F.posexplode("types").alias("position", "type"))
    raw = (F.when(F.col("position") >= F.col("indexed_inputs"),
                  F.substring("data", (F.col("position") - F.col("indexed_inputs")) * 32 + 1, F.lit(32)))
           .when(F.col("position") == 0, F.col("topic1")).when(F.col("position") == 1, F.col("topic2"))
           .otherwise(F.col("topic3")))
    return inputs.withColumn("_raw", raw).select(
        *LOG_KEY, "position", "address", "event", "type", input_text(F.col("_raw"), F.col("type")).alias("value"))


# ---- approvals --------------------------------------------------------------------

def approval_logs(logs: DataFrame, registry: DataFrame, topic: bytes) -> DataFrame:
    """Approval logs of configured tokens, copies collapsed, with the first defect in ``reason``."""
    candidates = unique_logs_by_block(route_logs(filter_event(logs, topic), registry))
    return candidates.select(
        "network", "block_number", "log_index", F.col("address").alias("token"), "tx_hash",
        transfer_defect().alias("reason"), *TOPICS, "data")


def approvals(classified: DataFrame) -> DataFrame:
    """Decoded approvals, zero values included; ``amount`` is the raw 32-byte value."""
    return classified.where(F.col("reason").isNull()).select(
        "network", "block_number", "log_index", "token", topic_address("topic1").alias("owner"),
        topic_address("topic2").alias("spender"), F.col("data").alias("amount"))


def standing_approvals(all_approvals: DataFrame, balances: DataFrame) -> DataFrame:
    """The latest approval of each owner and spender where it allows anything, and what it exposes.

    A later approval replaces an earlier one whatever order they arrive in;
    ``exposed`` is the part of the value that the owner's balance covers.
    """
    latest = (all_approvals.groupBy(*APPROVAL_KEY)
              .agg(F.max(F.struct("block_number", "log_index", "amount")).alias("_a")).select(*APPROVAL_KEY, "_a.*")
              .where(F.col("amount") != lit_bytes(bytes(32))))
    held = balances.select("network", "token", F.col("address").alias("owner"), "balance")
    small = decode_amount("amount")
    covered = F.greatest(F.least(F.coalesce(small, F.col("balance")), F.col("balance")), F.lit(0).cast(AMOUNT))
    return latest.join(held, ["network", "token", "owner"], "left").select(
        *APPROVAL_KEY, uint256_string("amount", small).alias("value"), "block_number", "log_index",
        F.when(F.col("balance").isNull(), F.lit(0)).otherwise(covered).cast(AMOUNT).alias("exposed"))

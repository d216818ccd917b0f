"""Declared schemas of the input tables and constants of the data model."""

from pyspark.sql import types as T

AMOUNT = T.DecimalType(38, 0)

CHAIN_BLOCKS = T.StructType([
    T.StructField("hash", T.BinaryType()),
    T.StructField("network", T.StringType()),
    T.StructField("number", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("parent_hash", T.BinaryType()),
    T.StructField("author", T.BinaryType()),
    T.StructField("difficulty", AMOUNT),
    T.StructField("total_difficulty", AMOUNT),
    T.StructField("gas_used", AMOUNT),
    T.StructField("gas_limit", AMOUNT),
    T.StructField("size", AMOUNT),
    T.StructField("receipts_root", T.BinaryType()),
    T.StructField("transactions_root", T.BinaryType()),
    T.StructField("state_root", T.BinaryType()),
    T.StructField("uncles_hash", T.BinaryType()),
])

CHAIN_HEADS = T.StructType([
    T.StructField("hash", T.BinaryType()),
    T.StructField("network", T.StringType()),
    T.StructField("number", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("parent_hash", T.BinaryType()),
    T.StructField("author", T.BinaryType()),
    T.StructField("gas_used", AMOUNT),
    T.StructField("seen_at", T.TimestampType()),
])

CHAIN_LOGS = T.StructType([
    T.StructField("network", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_hash", T.BinaryType()),
    T.StructField("tx_hash", T.BinaryType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("address", T.BinaryType()),
    T.StructField("topic0", T.BinaryType()),
    T.StructField("topic1", T.BinaryType()),
    T.StructField("topic2", T.BinaryType()),
    T.StructField("topic3", T.BinaryType()),
    T.StructField("data", T.BinaryType()),
])

TOKEN_CONFIG = T.StructType([
    T.StructField("network", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

EVENT_TOPICS = T.StructType([
    T.StructField("topic0", T.BinaryType()),
    T.StructField("name", T.StringType()),
    T.StructField("signature", T.StringType()),
    T.StructField("indexed_inputs", T.IntegerType()),
    T.StructField("data_words", T.IntegerType()),
])

TIME_PROBES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("network", T.StringType()),
    T.StructField("probe_time", T.TimestampType()),
])

BALANCE_CHECKPOINT = T.StructType([
    T.StructField("network", T.StringType()),
    T.StructField("token", T.BinaryType()),
    T.StructField("address", T.BinaryType()),
    T.StructField("balance", AMOUNT),
    T.StructField("last_updated_block", T.LongType()),
    T.StructField("checkpoint_block", T.LongType()),
])

TABLES = {
    "chain_blocks": CHAIN_BLOCKS,
    "chain_heads": CHAIN_HEADS,
    "chain_logs": CHAIN_LOGS,
    "token_config": TOKEN_CONFIG,
    "event_topics": EVENT_TOPICS,
    "time_probes": TIME_PROBES,
    "balance_checkpoint": BALANCE_CHECKPOINT,
}

# Header fields copied unchanged from a delivered header into the block tables.
HEADER_FIELDS = [
    "parent_hash", "author", "difficulty", "total_difficulty", "gas_used", "gas_limit",
    "size", "receipts_root", "transactions_root", "state_root", "uncles_hash",
]

# Canonical signature of the ERC-20 Transfer event, looked up in event_topics.
TRANSFER_SIGNATURE = "Transfer(address,address,uint256)"

# Bucket intervals of the rollups, in seconds.
INTERVALS = {"hour": 3600, "day": 86400}

# The zero address: source of mints and sink of burns.
ZERO_ADDRESS = bytes(20)

"""chainframe: ledger analytics for EVM-style chains on Apache Spark.

Block headers and raw event logs go in; decoded ERC-20 transfers, balance
ledgers, time-bucketed rollups, as-of lookups and data-quality audits come
out, as DataFrame operators that run in batch or on Structured Streaming.
"""

__all__ = ["session", "schemas"]

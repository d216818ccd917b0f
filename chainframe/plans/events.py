"""Jobs over events other than transfers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainframe.operators import events
from chainframe.operators.balances import wallet_balances
from chainframe.plans.transfers import deltas_of, registry_of
from chainframe.session import work_dir
from chainframe.sources.store import write_table
from chainframe.sources.tables import ChainTables, topic_of

APPROVAL_SIGNATURE = "Approval(address,address,uint256)"


def decode_known_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every input of every known event as exact text; logs without their event's shape are stored in ``out``."""
    t = ChainTables(spark, root)
    write_table(events.malformed_event_logs(t.chain_logs, t.event_topics), out or work_dir(spark, "malformed_events"))
    return events.decode_known_events(t.chain_logs, t.event_topics)


def token_approvals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Who may still move how much of each wallet's tokens.

    One pass over the logs stores every approval and, under
    ``status=quarantine``, the malformed ones; the standing approvals follow
    from the stored table.
    """
    t = ChainTables(spark, root)
    out = out or work_dir(spark, "token_approvals")
    log_path, standing_path = os.path.join(out, "approval_log"), os.path.join(out, "standing_approval")
    found = events.approval_logs(t.chain_logs, registry_of(t), topic_of(t.event_topics, APPROVAL_SIGNATURE))
    status = F.when(F.col("reason").isNull(), F.lit("approval")).otherwise(F.lit("quarantine"))
    write_table(found.withColumn("status", status), log_path, ["status"])
    stored = spark.read.schema(found.schema.add("status", "string")).parquet(log_path)
    standing = events.standing_approvals(events.approvals(stored.where("status = 'approval'")),
                                         wallet_balances(deltas_of(t)))
    write_table(standing, standing_path)
    return spark.read.parquet(standing_path)

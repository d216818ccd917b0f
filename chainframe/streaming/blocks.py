"""Streaming block jobs: the block index, closed-bucket stats and cumulative groups.

Headers arrive in any order and may repeat.  Each job keeps the unique
headers it has seen (append-only, partitioned by network) so a repeated
delivery changes nothing, and closes buckets by each network's latest block
time rather than by a watermark, so a late header still corrects its bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chainframe.operators import blocks as bk
from chainframe.operators import quality
from chainframe.schemas import INTERVALS
from chainframe.sources.store import VersionedTable
from chainframe.streaming.buckets import advance_heads, closing_rows, continue_cumulative, merge_state, state_key
from chainframe.streaming.runner import chain_feed, new_keys, run_stream, split_feed

BLOCK_KEY = ["network", "number"]


# ---- block index ----------------------------------------------------------------

@dataclass
class BlockIndexTables:
    block: VersionedTable
    block_time: VersionedTable
    rejects: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, out: str) -> "BlockIndexTables":
        return cls(VersionedTable(spark, f"{out}/block", BLOCK_KEY, append_only=True, partition_by=["network"], ranges_of="number"),
                   VersionedTable(spark, f"{out}/block_time", BLOCK_KEY, append_only=True, partition_by=["network"]),
                   VersionedTable(spark, f"{out}/block_rejects", BLOCK_KEY, append_only=True))


def index_headers(t: BlockIndexTables, headers: DataFrame, version: int) -> None:
    """Add the batch's new valid blocks to the block and block-time tables; keep rejects aside."""
    entities = bk.block_entities(headers)
    new = new_keys(entities, t.block, version)
    stored = t.block.write(new, version)
    t.block_time.write(stored.select("id", "network", "number", "timestamp"), version)
    t.rejects.write(bk.missing_required(headers), version)


def stream_block_index(spark: SparkSession, feed: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the block index current from the header stream under ``feed``; return the block-time table."""
    t = BlockIndexTables.at(spark, out)
    stream = chain_feed(spark, feed, max_files_per_trigger, logs=False)
    run_stream(stream, lambda batch, k: index_headers(t, split_feed(batch)[0], k), f"{out}/_checkpoint")
    return t.block_time.read().select("id", "network", "number", "timestamp")


# ---- bucket rollups -------------------------------------------------------------

@dataclass
class RollupTables:
    name: str
    series: VersionedTable
    heads: VersionedTable
    state: VersionedTable
    output: VersionedTable
    latest: VersionedTable
    report: VersionedTable
    starts: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, out: str, name: str) -> "RollupTables":
        dims = bk.ROLLUP_DIMS[name]
        key = ["network", "interval", "_bucket", *dims]
        return cls(
            name,
            VersionedTable(spark, f"{out}/_series", BLOCK_KEY, append_only=True, partition_by=["network"], ranges_of="number"),
            VersionedTable(spark, f"{out}/_heads", ["network"]),
            VersionedTable(spark, f"{out}/_state_{name}", state_key(dims), partition_by=["bucket_day"], partition_type=LongType()),
            VersionedTable(spark, f"{out}/{name}", key, partition_by=["interval"]),
            VersionedTable(spark, f"{out}/_latest_{name}", ["network", "interval", *dims]),
            VersionedTable(spark, f"{out}/{name}_constraints", ["network", "constraint"]),
            VersionedTable(spark, f"{out}/_starts", ["network"]),
        )


def bucketed_aggs(name: str):
    return [a for a in bk.rollup_aggs(name) if not a.cumulative]


def advance_starts(t: RollupTables, headers: DataFrame, version: int) -> DataFrame:
    """Store and return each network's lowest block number seen up to this batch."""
    now = quality.first_numbers(headers)
    before = t.starts.read(before=version)
    if before is not None:
        now = now.unionByName(before.select(*now.columns)).groupBy("network").agg(F.min("first_number").alias("first_number"))
    return t.starts.write(now, version)


def constraint_guard(t: RollupTables, starts: DataFrame, version: int, strict: bool):
    """Check the constraints on rows about to be written; store the report.

    A header still to come can break a constraint for a while, so violations
    hold no rows back.  With ``strict`` the batch fails instead, naming the
    first broken constraint, and nothing of it is written.
    """
    def check(rows: DataFrame) -> DataFrame:
        tables = {f"{t.name}_{interval}": rows.where(F.col("interval") == interval) for interval in INTERVALS}
        stored = t.report.write(quality.constraint_report(tables, starts), version)
        if strict:
            quality.enforce([r.asDict() for r in stored.where(~F.col("passed")).collect()], f"streamed {t.name}")
        return rows

    return check


def rollup_headers(t: RollupTables, headers: DataFrame, version: int, strict: bool = False) -> None:
    """One micro-batch of a block rollup: new unique headers, merged bucket state, closed buckets out."""
    dims = bk.ROLLUP_DIMS[t.name]
    aggs = bucketed_aggs(t.name)
    rows = bk.rollup_input(headers)
    new = new_keys(rows, t.series, version)
    new = t.series.write(new, version)
    old_heads, now_heads = advance_heads(t.heads, bk.heads(headers), version)
    merged = merge_state(t.state, new, dims, aggs, version)
    closed = closing_rows(t.state, merged, old_heads, now_heads, dims, version)
    public = closed.select("network", "interval", "_bucket", *dims, *[a.name for a in aggs])
    guard = constraint_guard(t, advance_starts(t, headers, version), version, strict)
    if t.name != "groups":
        t.output.write(guard(public), version)
        return
    totals = [(a.name, a.fn, a.arg) for a in bk.rollup_aggs(t.name) if a.cumulative]
    continue_cumulative(public, ["network", "interval", *dims], totals, t.output, t.latest, version,
                        before_write=guard)


def rollup_result(t: RollupTables) -> DataFrame:
    dims = bk.ROLLUP_DIMS[t.name]
    names = [a.name for a in bk.rollup_aggs(t.name)]
    rows = t.output.read()
    return rows.select("network", "interval", F.timestamp_seconds("_bucket").alias("timestamp"), *dims, *names)


def stream_rollup(spark: SparkSession, feed: str, out: str, name: str, max_files_per_trigger: int | None = None,
                  strict: bool = False) -> DataFrame:
    """Run one block rollup (``stats`` ... ``groups``) on the header stream; return the stored table."""
    t = RollupTables.at(spark, out, name)
    stream = chain_feed(spark, feed, max_files_per_trigger, logs=False)
    run_stream(stream, lambda batch, k: rollup_headers(t, split_feed(batch)[0], k, strict),
               f"{out}/_checkpoint_{name}")
    return rollup_result(t)


def stream_block_stats(spark: SparkSession, feed: str, out: str, max_files_per_trigger: int | None = None,
                       strict: bool = False) -> DataFrame:
    return stream_rollup(spark, feed, out, "stats", max_files_per_trigger, strict)


def stream_cumulative_groups(spark: SparkSession, feed: str, out: str, max_files_per_trigger: int | None = None,
                             strict: bool = False) -> DataFrame:
    return stream_rollup(spark, feed, out, "groups", max_files_per_trigger, strict)

"""Block jobs: the block index, the block time series, the ten rollups and block reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainframe.operators import blocks as bk
from chainframe.operators import forks, quality, reorgs
from chainframe.operators.rollup import add_cumulative, bucket_rows, finish, keep_closed, merge_buckets
from chainframe.schemas import INTERVALS
from chainframe.session import work_dir
from chainframe.sources.store import append_immutable, write_table
from chainframe.sources.tables import ChainTables, select_network

ROLLUP_NAMES = ["stats", "group_1", "group_2", "group_3", "groups"]


def _tables(spark: SparkSession, root: str) -> ChainTables:
    return ChainTables(spark, root)


# ---- block index -------------------------------------------------------------

def index_blocks(spark: SparkSession, blocks: DataFrame, out: str, start_block: int = 0) -> dict[str, str]:
    """Append new blocks from ``start_block`` on to the stored block and block-time tables; report incomplete headers.

    Keys already stored are left alone, so rerunning over the same or a
    repeated input adds nothing.
    """
    paths = {n: os.path.join(out, n) for n in ("block", "block_time", "block_rejects")}
    blocks = blocks.where(F.col("number").isNull() | (F.col("number") >= start_block))
    write_table(bk.missing_required(blocks), paths["block_rejects"], mode="append")
    append_immutable(spark, bk.block_entities(blocks), paths["block"], ["network", "number"])
    append_immutable(spark, bk.block_times(blocks), paths["block_time"], ["network", "number"])
    return paths


def block_index(spark: SparkSession, root: str, start_block: int = 0, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "block_index")
    paths = index_blocks(spark, _tables(spark, root).chain_blocks, out, start_block)
    return spark.read.parquet(paths["block"])


def block_time_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "block_time_index")
    path = os.path.join(out, "block_time")
    append_immutable(spark, bk.block_times(_tables(spark, root).chain_blocks), path, ["network", "number"])
    return spark.read.parquet(path)


def block_series(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the block time series and its narrow form; return the series."""
    out = out or work_dir(spark, "block_series")
    series = bk.block_series(_tables(spark, root).chain_blocks)
    write_table(series, os.path.join(out, "block"))
    stored = spark.read.parquet(os.path.join(out, "block"))
    write_table(bk.block_time_series(stored), os.path.join(out, "block_time"))
    return stored


# ---- rollups -----------------------------------------------------------------

def rollup_base(blocks: DataFrame) -> DataFrame:
    """Hourly bucket rows at the finest grain, (network, group_3): every rollup merges from these."""
    return bucket_rows(bk.rollup_input(blocks), INTERVALS["hour"],
                       ["network", "group_1", "group_2", "group_3"], bk.STATS_AGGS)


def rollups_from_base(base: DataFrame, block_heads: DataFrame) -> dict[str, DataFrame]:
    """The ten rollup tables (``stats_hour`` ... ``groups_day``) from the finest hourly rows."""
    tables = {}
    for name in ROLLUP_NAMES:
        dims = bk.ROLLUP_DIMS[name]
        aggs = bk.rollup_aggs(name)
        for interval, duration in INTERVALS.items():
            if interval == "hour" and name in ("group_3", "groups"):
                rows = base
            else:
                rows = merge_buckets(base, duration, ["network", *dims], bk.STATS_AGGS)
            rows = keep_closed(rows, duration, block_heads, ["network"])
            rows = add_cumulative(rows, ["network", *dims], aggs)
            shaped = finish(rows, interval, ["network", *dims], aggs)
            tables[f"{name}_{interval}"] = shaped.select(
                "network", "interval", "timestamp", *dims, *[a.name for a in aggs])
    return tables


def run_block_rollups(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write the ten rollups: the finest hourly rows once, then all tables from them."""
    t = _tables(spark, root)
    base_path = os.path.join(out, "_hourly_base")
    write_table(rollup_base(t.chain_blocks), base_path)
    tables = rollups_from_base(spark.read.parquet(base_path), bk.heads(t.chain_blocks))
    paths = {}
    for name, df in tables.items():
        paths[name] = os.path.join(out, name)
        write_table(df, paths[name])
    return paths


def block_rollups(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the rollup job; return an inventory of the ten stored tables (table, network, rows)."""
    out = out or work_dir(spark, "block_rollups")
    paths = run_block_rollups(spark, root, out)
    parts = [spark.read.parquet(p).groupBy("network").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table"), "network", "rows") for n, p in paths.items()]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def _rollup(spark: SparkSession, root: str, name: str, out: str | None) -> DataFrame:
    """Store one rollup, its hours and days in folders of their own, and return it."""
    out = out or work_dir(spark, f"{name}_rollup")
    rolled = bk.block_rollup(_tables(spark, root).chain_blocks, name)
    write_table(rolled, out, ["interval"])
    return spark.read.parquet(out).select(*rolled.columns)


def stats_rollup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _rollup(spark, root, "stats", out)


def group_1_rollup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _rollup(spark, root, "group_1", out)


def group_2_rollup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _rollup(spark, root, "group_2", out)


def group_3_rollup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _rollup(spark, root, "group_3", out)


def groups_rollup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _rollup(spark, root, "groups", out)


def rollup_audit_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the stored rollups, then run every audit check on them."""
    out = out or work_dir(spark, "rollup_audit_report")
    paths = run_block_rollups(spark, root, out)
    tables = {n: spark.read.parquet(p) for n, p in paths.items()}
    blocks = _tables(spark, root).chain_blocks
    networks = blocks.select("network").where(F.col("network").isNotNull()).distinct()
    return quality.audit_report(tables, bk.block_times(blocks), networks)


def write_guarded_rollups(spark: SparkSession, root: str, out: str, strict: bool = True) -> DataFrame:
    """Check the twelve constraints per network; write rollups only for networks passing all.

    With ``strict`` the run then fails naming the first broken constraint.
    Returns the constraint report.
    """
    t = _tables(spark, root)
    base_path = os.path.join(out, "_hourly_base")
    write_table(rollup_base(t.chain_blocks), base_path)
    tables = rollups_from_base(spark.read.parquet(base_path), bk.heads(t.chain_blocks))
    report = quality.constraint_report(tables, quality.first_numbers(t.chain_blocks))
    report_path = os.path.join(out, "constraint_report")
    write_table(report, report_path)
    stored = spark.read.parquet(report_path)
    passing = stored.groupBy("network").agg(F.min(F.col("passed").cast("int")).alias("_ok")).where("_ok = 1")
    for name, df in tables.items():
        write_table(df.join(passing.select("network"), on="network", how="left_semi"), os.path.join(out, name))
    if strict:
        quality.enforce([r.asDict() for r in stored.where(~F.col("passed")).collect()])
    return stored


def enforce_rollup_constraints(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "enforce_rollup_constraints")
    return write_guarded_rollups(spark, root, out, strict=False).select(
        "network", "constraint", "table", "violations", "passed")


def bucket_boundary_blocks(spark: SparkSession, root: str) -> DataFrame:
    blocks = _tables(spark, root).chain_blocks
    return quality.boundary_blocks(bk.block_rollup(blocks, "stats"), bk.block_times(blocks))


# ---- lookups -----------------------------------------------------------------

def blocks_by_hash(spark: SparkSession, root: str, hashes: DataFrame | None = None) -> DataFrame:
    """Indexed blocks whose hash is in the column ``hash`` of ``hashes``; by default all blocks that another one names as its parent."""
    blocks = _tables(spark, root).chain_blocks
    wanted = blocks.select(F.col("parent_hash").alias("hash")) if hashes is None else hashes
    return bk.blocks_by_hash(bk.block_entities(blocks), wanted)


def _lookup_params(blocks: DataFrame):
    """First network by name and the middle half of its number and time ranges."""
    row = (blocks.where(F.col("network").isNotNull()).groupBy("network")
           .agg(F.min("number").alias("lo"), F.max("number").alias("hi"),
                F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
           .orderBy("network").limit(1).collect()[0])
    n_span, t_span = row["hi"] - row["lo"], row["t1"] - row["t0"]
    return (row["network"], row["lo"] + n_span // 4, row["hi"] - n_span // 4,
            row["t0"] + t_span // 4, row["t1"] - t_span // 4)


def blocks_in_number_range(spark: SparkSession, root: str, network: str | None = None,
                           lo: int | None = None, hi: int | None = None) -> DataFrame:
    blocks = _tables(spark, root).chain_blocks
    if network is None:
        network, lo, hi, _, _ = _lookup_params(blocks)
    found = bk.blocks_by_number(select_network(blocks, network), lo, hi)
    return bk.block_times(found).select("id", "number", "timestamp")


def blocks_in_time_range(spark: SparkSession, root: str, network: str | None = None,
                         start: int | None = None, end: int | None = None) -> DataFrame:
    """Copies of a header are identical, so the range filter runs before their removal and reaches the scan."""
    blocks = _tables(spark, root).chain_blocks
    if network is None:
        network, _, _, start, end = _lookup_params(blocks)
    found = bk.blocks_by_time(select_network(blocks, network), start, end)
    return bk.block_times(found).select("id", "number", "timestamp")


def block_at_time(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return bk.block_at_time(t.time_probes, bk.block_times(t.chain_blocks))


# ---- reports -----------------------------------------------------------------

def block_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.block_feed_quality(_tables(spark, root).chain_blocks)


def log_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.log_feed_quality(t.chain_logs, t.chain_blocks, t.transfer_topic())


def chain_continuity_check(spark: SparkSession, root: str) -> DataFrame:
    return bk.chain_continuity(bk.block_entities(_tables(spark, root).chain_blocks))


def reorg_candidates(spark: SparkSession, root: str) -> DataFrame:
    return bk.reorg_candidates(_tables(spark, root).chain_heads)


def canonical_chain(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the canonical headers and the orphaned ones, in folders of their own, and return both."""
    out = out or work_dir(spark, "canonical_chain")
    chain = forks.canonical_chain(_tables(spark, root).chain_heads, os.path.join(out, "steps"))
    write_table(chain, os.path.join(out, "header"), ["canonical"])
    return spark.read.schema(chain.schema).parquet(os.path.join(out, "header")).select(*chain.columns)


def reorg_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every reorganisation of the chain tip as it was heard, with the blocks it undid; stored under ``out``."""
    out = out or work_dir(spark, "reorg_history")
    history = reorgs.reorg_history(_tables(spark, root).chain_heads, os.path.join(out, "steps"))
    write_table(history, os.path.join(out, "reorg"))
    return spark.read.schema(history.schema).parquet(os.path.join(out, "reorg"))


def block_interval_stats(spark: SparkSession, root: str) -> DataFrame:
    return bk.block_interval_stats(bk.block_entities(_tables(spark, root).chain_blocks))


def block_producer_share(spark: SparkSession, root: str) -> DataFrame:
    return bk.block_producer_share(bk.block_entities(_tables(spark, root).chain_blocks))

"""Block index, block time series, block rollups and block lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainframe.functions.keys import series_id
from chainframe.functions.time import bucket_start, epoch_day, epoch_seconds
from chainframe.operators.rollup import Agg, rollup_intervals
from chainframe.schemas import HEADER_FIELDS, INTERVALS

REQUIRED = ["hash", "network", "number", "timestamp"]

SIX = ["count", "max", "min", "sum", "first", "last"]


def unique_blocks(blocks: DataFrame, required=("network", "number", "timestamp")) -> DataFrame:
    """Copies of a header (equal network and number) collapse into one row."""
    cond = None
    for c in required:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return blocks.where(cond).dropDuplicates(["network", "number"])


def missing_required(blocks: DataFrame) -> DataFrame:
    """Delivered headers lacking a required field, with the first one missing."""
    reason = None
    for c in REQUIRED:
        reason = (F.when(F.col(c).isNull(), F.lit(c)) if reason is None
                  else reason.when(F.col(c).isNull(), F.lit(c)))
    return blocks.select("*", reason.alias("missing")).where(F.col("missing").isNotNull())


def block_entities(blocks: DataFrame) -> DataFrame:
    """The block table: one validated row per block, id = hash, header fields kept with nulls."""
    uniq = unique_blocks(blocks, REQUIRED)
    return uniq.select(F.col("hash").alias("id"), "network", "number", "timestamp", *HEADER_FIELDS)


def block_times(blocks: DataFrame) -> DataFrame:
    """The narrow block-time table: id, network, number, timestamp (epoch seconds)."""
    uniq = unique_blocks(blocks, ("hash", "network", "number", "timestamp"))
    return uniq.select(F.col("hash").alias("id"), "network", "number", "timestamp")


def block_series(blocks: DataFrame) -> DataFrame:
    """The block time series feeding the rollups: generated id, UTC time, hash,
    number, number modulo 10, 100 and 1000, and the header fields."""
    uniq = unique_blocks(blocks, ("hash", "network", "number", "timestamp"))
    return uniq.select(
        "network",
        series_id("number").alias("id"),
        F.timestamp_seconds("timestamp").alias("timestamp"),
        "hash", "number",
        *modulo_groups("number"),
        *HEADER_FIELDS,
    )


def block_time_series(series: DataFrame) -> DataFrame:
    """Narrow time series: id, timestamp, hash, number (plus network)."""
    return series.select("network", "id", "timestamp", "hash", "number")


def modulo_groups(number: str = "number", moduli=(10, 100, 1000)):
    return [F.pmod(F.col(number), F.lit(m)).cast("int").alias(f"group_{i + 1}") for i, m in enumerate(moduli)]


def rollup_input(blocks: DataFrame) -> DataFrame:
    """Rows the rollups aggregate: one per block, with epoch ``seconds`` and order ``id``."""
    uniq = unique_blocks(blocks)
    return uniq.select(
        "network", "number", F.col("timestamp").alias("seconds"), series_id("number").alias("id"),
        "gas_used", "difficulty", *modulo_groups("number"))


def heads(blocks: DataFrame) -> DataFrame:
    """Latest delivered block time per network; buckets ending by then are closed."""
    return blocks.where(F.col("timestamp").isNotNull()).groupBy("network").agg(F.max("timestamp").alias("head_time"))


NUMBER_AGGS = [
    Agg("count", "count"),
    Agg("max", "max", "number"),
    Agg("min", "min", "number"),
    Agg("sum", "sum", "number"),
    Agg("first", "first", "number"),
    Agg("last", "last", "number"),
]

STATS_AGGS = NUMBER_AGGS + [Agg("max_gas", "max", "gas_used"), Agg("max_difficulty", "max", "difficulty")]

TOTAL_AGGS = [
    Agg("total_count", "count", "count", cumulative=True),
    Agg("total_max", "max", "max", cumulative=True),
    Agg("total_min", "min", "min", cumulative=True),
    Agg("total_sum", "sum", "sum", cumulative=True),
    Agg("total_first", "first", "first", cumulative=True),
    Agg("total_last", "last", "last", cumulative=True),
]

ROLLUP_DIMS = {
    "stats": [],
    "group_1": ["group_1"],
    "group_2": ["group_2"],
    "group_3": ["group_3"],
    "groups": ["group_1", "group_2", "group_3"],
}


def _order(df: DataFrame, dims: list[str], aggs: list[Agg]) -> DataFrame:
    return df.select("network", "interval", "timestamp", *dims, *[a.name for a in aggs])


def block_rollup(blocks: DataFrame, name: str) -> DataFrame:
    """One of the five block rollups, hourly and daily, over closed buckets of each network."""
    dims = ROLLUP_DIMS[name]
    aggs = STATS_AGGS if name == "stats" else NUMBER_AGGS + (TOTAL_AGGS if name == "groups" else [])
    out = rollup_intervals(rollup_input(blocks), ["network", *dims], aggs,
                           heads=heads(blocks), head_keys=["network"])
    return _order(out, dims, aggs)


def rollup_aggs(name: str) -> list[Agg]:
    return STATS_AGGS if name == "stats" else NUMBER_AGGS + (TOTAL_AGGS if name == "groups" else [])


def blocks_by_hash(block_table: DataFrame, hashes: DataFrame, column: str = "hash") -> DataFrame:
    """Indexed blocks whose id is in a table of hashes; repeated hashes count once.

    The hash set is made distinct first, so a table with one row per log
    shrinks map-side to one row per block before the shuffle.
    """
    wanted = hashes.select(F.col(column).alias("id")).where(F.col("id").isNotNull()).distinct()
    return block_table.join(wanted, on="id", how="left_semi")


def reorg_candidates(announced: DataFrame) -> DataFrame:
    """Headers announced for a number that another header of the network was first seen at, next to that one.

    Rows equal in (network, hash) are copies.  The first header is the one seen
    earliest, then the one with the lowest hash.
    """
    fields = ["hash", "parent_hash", "timestamp", "author", "gas_used", "seen_at"]
    w = Window.partitionBy("network", "number").orderBy("seen_at", "hash")
    header = F.struct(*fields)
    ranked = announced.dropDuplicates(["network", "hash"]).select(
        "network", "number", F.first(header).over(w).alias("first"), header.alias("other"),
        F.row_number().over(w).alias("_rn"))
    return ranked.where(F.col("_rn") > 1).select(
        "network", "number", *[F.col(f"{side}.{f}").alias(f"{side}_{f}") for side in ("first", "other") for f in fields])


def blocks_by_number(block_time_table: DataFrame, lo: int, hi: int) -> DataFrame:
    """Blocks with ``lo <= number <= hi``."""
    return block_time_table.where(F.col("number").between(F.lit(lo), F.lit(hi)))


def blocks_by_time(block_time_table: DataFrame, start: int, end: int) -> DataFrame:
    """Blocks with ``start <= timestamp < end`` (epoch seconds)."""
    return block_time_table.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))


def block_at_time(probes: DataFrame, block_time_table: DataFrame, time_col: str = "probe_time",
                  key_cols=("probe_id", "network")) -> DataFrame:
    """As-of lookup: the latest block of the probe's network at or before each probe time.

    Ties within a second go to the highest number.  The plan has no range or
    cross join and no window over raw rows of a whole network:

    1. probe times collapse to distinct (network, second) keys, so however many
       probes share a second they become one row;
    2. each key is resolved inside its (network, hour) by a window over that
       hour's block seconds and probe seconds: at most 3,600 probe keys plus
       the hour's blocks per window partition;
    3. a key with no block earlier in its hour takes the carry, the last block
       of an earlier hour, from a window over one summary row per network and
       hour (bounded by the time span, not by the data volume);
    4. probes join back to their resolved key on (network, second).
    """
    hour = INTERVALS["hour"]
    seconds = (block_time_table.groupBy("network", F.col("timestamp").alias("_s"))
               .agg(F.max(F.struct("number", "id")).alias("_top")))
    seconds = seconds.select("network", "_s", F.struct(
        F.col("_s").alias("block_timestamp"), F.col("_top.number").alias("number"),
        F.col("_top.id").alias("hash")).alias("_blk"))
    blk_type = seconds.schema["_blk"].dataType
    keys = (probes.where(F.col(time_col).isNotNull())
            .select("network", epoch_seconds(time_col).alias("_s")).distinct()
            .withColumn("_hour", bucket_start("_s", hour)))

    # 2. latest block second at or before each key, within the key's hour
    events = (seconds.select("network", "_s", bucket_start("_s", hour).alias("_hour"), F.lit(0).alias("_kind"), "_blk")
              .unionByName(keys.select("network", "_s", "_hour", F.lit(1).alias("_kind"),
                                       F.lit(None).cast(blk_type).alias("_blk"))))
    w = (Window.partitionBy("network", "_hour").orderBy("_s", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_hour = (events.withColumn("_near", F.last("_blk", ignorenulls=True).over(w))
               .where(F.col("_kind") == 1).select("network", "_s", "_hour", "_near"))

    # 3. carry: last block of any earlier hour, for each hour holding keys
    per_hour = seconds.groupBy("network", bucket_start("_s", hour).alias("_hour")).agg(F.max("_blk").alias("_blk"))
    probe_hours = keys.select("network", "_hour").distinct()
    carry_events = (per_hour.select("network", "_hour", F.lit(1).alias("_kind"), "_blk")
                    .unionByName(probe_hours.select("network", "_hour", F.lit(0).alias("_kind"),
                                                    F.lit(None).cast(blk_type).alias("_blk"))))
    wc = (Window.partitionBy("network").orderBy("_hour", "_kind")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (carry_events.withColumn("_carry", F.last("_blk", ignorenulls=True).over(wc))
             .where(F.col("_kind") == 0).select("network", "_hour", "_carry"))

    resolved = (in_hour.join(carry, on=["network", "_hour"], how="left")
                .select("network", "_s", F.coalesce("_near", "_carry").alias("_m")))
    # 4. back to every probe
    out = probes.withColumn("_s", epoch_seconds(time_col)).join(resolved, on=["network", "_s"], how="left")
    return out.select(*key_cols, time_col,
                      F.col("_m.number").alias("number"), F.col("_m.hash").alias("hash"),
                      F.col("_m.block_timestamp").alias("block_timestamp"))


def predecessor_pairs(block_table: DataFrame) -> DataFrame:
    """Each indexed block with its predecessor (number - 1) when present: an
    equi-join on (network, number), no window over a whole network."""
    prev = block_table.select("network", (F.col("number") + 1).alias("number"),
                              F.col("id").alias("_prev_id"), F.col("timestamp").alias("_prev_ts"))
    return block_table.join(prev, on=["network", "number"], how="left")


def chain_continuity(block_table: DataFrame) -> DataFrame:
    """Per network: blocks, number gaps, broken parent links, time regressions, same-second blocks."""
    pairs = predecessor_pairs(block_table)
    has_prev = F.col("_prev_id").isNotNull()
    link_ok = F.coalesce(F.col("parent_hash") == F.col("_prev_id"), F.lit(False))
    return pairs.groupBy("network").agg(
        F.count(F.lit(1)).alias("blocks"),
        (F.max("number") - F.min("number") + 1 - F.count(F.lit(1))).alias("gaps"),
        F.count_if(has_prev & ~link_ok).alias("parent_mismatches"),
        F.count_if(has_prev & (F.col("timestamp") < F.col("_prev_ts"))).alias("time_regressions"),
        F.count_if(has_prev & (F.col("timestamp") == F.col("_prev_ts"))).alias("same_second"),
    )


def block_interval_stats(block_table: DataFrame) -> DataFrame:
    """Daily production pace: blocks and min, max and mean seconds since the previous block."""
    pairs = predecessor_pairs(block_table).withColumn(
        "_gap", F.when(F.col("_prev_id").isNotNull(), F.col("timestamp") - F.col("_prev_ts")))
    return pairs.groupBy("network", epoch_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count("_gap").alias("gaps"),
        F.min("_gap").alias("min_gap"),
        F.max("_gap").alias("max_gap"),
        F.avg(F.col("_gap").cast("double")).alias("mean_gap"),
    )


def block_producer_share(block_table: DataFrame) -> DataFrame:
    """Daily share of blocks per author; a null author is its own group."""
    per_author = block_table.groupBy("network", epoch_day("timestamp").alias("day"), "author").agg(
        F.count(F.lit(1)).alias("blocks"))
    w = Window.partitionBy("network", "day")
    return per_author.withColumn("share", F.col("blocks") / F.sum("blocks").over(w))

"""Time-bucket rollups with bucketed and cumulative aggregates.

A rollup groups a time series into UTC buckets ``[t, t+d)`` by its
dimensions.  Hours are computed from rows (with map-side partial
aggregation); days are merged from hours, so the raw rows are read once.
Cumulative aggregates run as a window over *bucket* rows of one dimension
tuple, never over raw rows, so each window partition holds at most one row
per bucket.

The module knows nothing about chains: any table with epoch seconds, an
order id and dimension columns works.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainframe.functions.time import bucket_start
from chainframe.schemas import AMOUNT, INTERVALS

FUNCTIONS = ("count", "max", "min", "sum", "first", "last")


@dataclass(frozen=True)
class Agg:
    """One aggregate field: ``fn`` over ``arg``; ``cumulative`` spans all earlier buckets."""

    name: str
    fn: str
    arg: str | None = None
    cumulative: bool = False

    def __post_init__(self):
        if self.fn not in FUNCTIONS:
            raise ValueError(f"unknown aggregate {self.fn}")


def agg_count() -> Column:
    return F.count(F.lit(1))


def agg_max(arg) -> Column:
    return F.max(arg)


def agg_min(arg) -> Column:
    return F.min(arg)


def agg_sum(arg) -> Column:
    """Exact sum, widened to decimal(38,0)."""
    return F.sum(F.col(arg).cast(AMOUNT) if isinstance(arg, str) else arg.cast(AMOUNT))


def agg_first(arg, order: str = "id") -> Column:
    """Value of the row with the lowest order id."""
    return F.min_by(arg, order)


def agg_last(arg, order: str = "id") -> Column:
    """Value of the row with the highest order id."""
    return F.max_by(arg, order)


def _row_agg(a: Agg, order: str) -> Column:
    if a.fn == "count":
        return agg_count()
    if a.fn == "max":
        return agg_max(a.arg)
    if a.fn == "min":
        return agg_min(a.arg)
    if a.fn == "sum":
        return agg_sum(a.arg)
    if a.fn == "first":
        return agg_first(a.arg, order)
    return agg_last(a.arg, order)


def _merge_agg(a: Agg) -> Column:
    c = F.col(a.name)
    if a.fn in ("count", "sum"):
        return F.sum(c)
    if a.fn == "max":
        return F.max(c)
    if a.fn == "min":
        return F.min(c)
    if a.fn == "first":
        return F.min_by(c, "_min_id")
    return F.max_by(c, "_max_id")


def bucket_rows(series: DataFrame, duration: int, dims: list[str], aggs: list[Agg],
                seconds: str = "seconds", order: str = "id") -> DataFrame:
    """One row per dimension tuple and bucket: ``_bucket`` (epoch seconds), the
    bucketed aggregates and the member order ids ``id``, ``_min_id``, ``_max_id``."""
    exprs = [_row_agg(a, order).alias(a.name) for a in aggs if not a.cumulative]
    exprs += [F.max(order).alias("id"), F.min(order).alias("_min_id"), F.max(order).alias("_max_id")]
    return series.groupBy(*dims, bucket_start(seconds, duration).alias("_bucket")).agg(*exprs)


def merge_buckets(rows: DataFrame, duration: int, dims: list[str], aggs: list[Agg]) -> DataFrame:
    """Merge finer bucket rows into coarser buckets of ``duration`` seconds (e.g. hours into days)."""
    return rows.groupBy(*dims, bucket_start("_bucket", duration).alias("_bucket")).agg(*merge_exprs(aggs))


def merge_exprs(aggs: list[Agg]) -> list[Column]:
    """Aggregates that merge bucket rows, with their member order ids, into one row."""
    exprs = [_merge_agg(a).alias(a.name) for a in aggs if not a.cumulative]
    return exprs + [F.max("id").alias("id"), F.min("_min_id").alias("_min_id"), F.max("_max_id").alias("_max_id")]


def keep_closed(rows: DataFrame, duration: int, heads: DataFrame | None, head_keys: list[str]) -> DataFrame:
    """Keep buckets whose end is at or before the head time of their key (e.g. network)."""
    if heads is None:
        return rows
    # one head row per network: sending it to the rows keeps a busy network from landing in one task
    joined = rows.join(F.broadcast(heads), on=head_keys, how="inner")
    return joined.where(F.col("_bucket") + F.lit(duration) <= F.col("head_time")).drop("head_time")


def lifetime(dims: list[str], order: str = "timestamp") -> Window:
    """This and every earlier bucket row of the same dimensions."""
    return Window.partitionBy(*dims).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def cumulative_count(col: str, dims: list[str], order: str = "timestamp") -> Column:
    """Lifetime row count from bucketed counts."""
    return F.sum(col).over(lifetime(dims, order))


def cumulative_sum(col: str, dims: list[str], order: str = "timestamp") -> Column:
    return F.sum(col).over(lifetime(dims, order))


def cumulative_max(col: str, dims: list[str], order: str = "timestamp") -> Column:
    return F.max(col).over(lifetime(dims, order))


def cumulative_min(col: str, dims: list[str], order: str = "timestamp") -> Column:
    return F.min(col).over(lifetime(dims, order))


def cumulative_first(col: str, dims: list[str], order: str = "timestamp") -> Column:
    """The dimensions' first value ever: the earliest bucket's."""
    return F.first(col).over(lifetime(dims, order))


def cumulative_last(col: str, dims: list[str], order: str = "timestamp") -> Column:
    """The latest value so far: the current bucket's."""
    return F.last(col).over(lifetime(dims, order))


def add_cumulative(rows: DataFrame, partition: list[str], aggs: list[Agg]) -> DataFrame:
    """Lifetime aggregates over this and every earlier bucket of the same partition.

    Each cumulative ``Agg`` reads the bucketed column of the same function
    (``count``, ``sum``, ``max``, ``min``, ``first``, ``last``) named by its ``arg``.
    """
    w = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows
    for a in aggs:
        if not a.cumulative:
            continue
        src = F.col(a.arg)
        if a.fn in ("count", "sum"):
            col = F.sum(src)
        elif a.fn == "max":
            col = F.max(src)
        elif a.fn == "min":
            col = F.min(src)
        elif a.fn == "first":
            col = F.first(src)
        else:
            col = F.last(src)
        out = out.withColumn(a.name, col.over(w))
    return out


def finish(rows: DataFrame, interval: str, dims: list[str], aggs: list[Agg], keep_internal: bool = False) -> DataFrame:
    """Public shape: dims, ``interval``, bucket ``timestamp``, then the aggregates."""
    cols = [*dims, F.lit(interval).alias("interval"), F.timestamp_seconds("_bucket").alias("timestamp"),
            *[a.name for a in aggs]]
    if keep_internal:
        cols += ["id", "_bucket", "_min_id", "_max_id"]
    return rows.select(*cols)


def rollup_intervals(series: DataFrame, dims: list[str], aggs: list[Agg],
                     heads: DataFrame | None = None, head_keys: list[str] | None = None,
                     seconds: str = "seconds", order: str = "id",
                     cumulative_by: list[str] | None = None, intervals=("hour", "day")) -> DataFrame:
    """Hour and day rollups from one definition, days merged from hours, as one table
    with an ``interval`` column."""
    hours = bucket_rows(series, INTERVALS["hour"], dims, aggs, seconds, order)
    out = None
    for name in intervals:
        duration = INTERVALS[name]
        rows = hours if name == "hour" else merge_buckets(hours, duration, dims, aggs)
        rows = keep_closed(rows, duration, heads, head_keys or [])
        rows = add_cumulative(rows, cumulative_by or dims, aggs)
        part = finish(rows, name, dims, aggs)
        out = part if out is None else out.unionByName(part)
    return out

"""Data-quality rules: rollup audits, write-time constraints and feed reports.

Every rule is a boolean column over a table.  A report counts rows and
violations per table in one aggregate pass, so an audit of ten tables is ten
small aggregations over already-aggregated rollups, never a pass per rule.
As with SQL ``CHECK``, a rule that evaluates to null passes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainframe.functions.decode import transfer_defect
from chainframe.functions.time import epoch_day
from chainframe.schemas import INTERVALS


@dataclass(frozen=True)
class Rule:
    """A named violation predicate: rows where ``violation`` is true break the rule."""

    name: str
    violation: Column


ROLLUP_TABLES = [f"{name}_{interval}" for name in ("stats", "group_1", "group_2", "group_3", "groups")
                 for interval in ("hour", "day")]


def _c(name: str) -> Column:
    return F.col(name)


def bucket_seconds() -> Column:
    return F.unix_seconds(_c("timestamp"))


def audit_rules(table: str) -> list[Rule]:
    """The audit checks that apply to one rollup table (block_timestamp is separate: it needs a join)."""
    interval = table.rsplit("_", 1)[1]
    d = INTERVALS[interval]
    rules = [
        Rule("max_eq_last", _c("max") != _c("last")),
        Rule("min_eq_first", _c("min") != _c("first")),
    ]
    if table.startswith("stats"):
        rules.append(Rule("sum_correct", (_c("first") > 1) & (
            _c("sum") * 2 != (_c("last") - _c("first") + 1).cast("decimal(38,0)") * (_c("last") + _c("first")))))
    rules.append(Rule("bucket_timestamp", F.pmod(bucket_seconds(), F.lit(d)) != 0))
    if table == "group_3_hour":
        rules.append(Rule("count_min_max",
                          ((_c("count") == 1) & (_c("min") != _c("max")))
                          | ((_c("count") == 2) & (_c("max") != _c("min") + 1000))
                          | (_c("count") > 2)))
    if table == "groups_hour":
        g3 = _c("group_3").cast("long")
        rules.append(Rule("total_min_max",
                          (_c("total_min") != g3) | (_c("total_first") != g3)
                          | (_c("total_max") != _c("max")) | (_c("total_last") != _c("max"))))
        rules.append(Rule("total_count_sum",
                          _c("total_sum") * 2 != (_c("total_count") * (g3 * 2 + (_c("total_count") - 1) * 1000))
                          .cast("decimal(38,0)")))
    return rules


def _window_totals_rule(table_df: DataFrame) -> DataFrame:
    """Recompute running count and sum per (network, group_3) over the buckets so far."""
    w = (Window.partitionBy("network", "group_3").orderBy("timestamp")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return table_df.withColumn("_bad", (_c("total_count") != F.sum("count").over(w))
                               | (_c("total_sum") != F.sum("sum").over(w)))


def audit_table(table: str, table_df: DataFrame, block_time_table: DataFrame) -> DataFrame:
    """(network, check, table, rows, violations, passed) for every check of one rollup table."""
    rules = audit_rules(table)
    df = table_df
    if table == "groups_hour":
        df = _window_totals_rule(df)
        rules = rules + [Rule("window_totals", _c("_bad"))]
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(r.violation).alias(r.name) for r in rules]
    per_network = df.groupBy("network").agg(*aggs)
    names = [r.name for r in rules]
    stacked = per_network.select("network", "rows", F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).alias("violations")) for n in names])).alias("_r"))
    checks = stacked.select("network", F.col("_r.check").alias("check"), "rows",
                            F.col("_r.violations").alias("violations"))
    bounds = _block_timestamp_check(table, table_df, block_time_table)
    out = checks.unionByName(bounds)
    return out.select("network", "check", F.lit(table).alias("table"), "rows", "violations",
                      (F.col("violations") == 0).alias("passed"))


def boundary_blocks(rolled: DataFrame, block_time_table: DataFrame) -> DataFrame:
    """Each bucket with its lowest and highest block, once when they are the same.

    ``number IN (min, max)`` would be a nested-loop join; exploding the two
    numbers turns it into an equi-join on (network, number).
    """
    ends = rolled.select("network", "interval", "timestamp",
                         F.explode(F.array_distinct(F.array("min", "max"))).alias("number"))
    times = block_time_table.select("network", "number", F.col("timestamp").alias("block_timestamp"))
    return ends.join(times, on=["network", "number"], how="inner").select(
        "network", "interval", "timestamp", "number", "block_timestamp")


def _block_timestamp_check(table: str, table_df: DataFrame, block_time_table: DataFrame) -> DataFrame:
    d = INTERVALS[table.rsplit("_", 1)[1]]
    rows = table_df.groupBy("network").agg(F.count(F.lit(1)).alias("rows"))
    ends = table_df.select("network", "timestamp",
                           F.explode(F.array_distinct(F.array("min", "max"))).alias("number"))
    times = block_time_table.select("network", "number", F.col("timestamp").alias("_bt"))
    start = F.unix_seconds(_c("timestamp"))
    bad = (ends.join(times, on=["network", "number"], how="inner")
           .where(~F.col("_bt").between(start, start + F.lit(d)))
           .groupBy("network").agg(F.count(F.lit(1)).alias("_v")))
    return rows.join(bad, on="network", how="left").select(
        "network", F.lit("block_timestamp").alias("check"), "rows",
        F.coalesce("_v", F.lit(0)).alias("violations"))


def audit_report(tables: dict[str, DataFrame], block_time_table: DataFrame, networks: DataFrame) -> DataFrame:
    """All audit checks over all rollup tables: 46 rows for each of ``networks``, also where a table has no rows yet."""
    found, checks = None, []
    for table in ROLLUP_TABLES:
        part = audit_table(table, tables[table], block_time_table)
        found = part if found is None else found.unionByName(part)
        names = [r.name for r in audit_rules(table)] + ["block_timestamp"] + ["window_totals"] * (table == "groups_hour")
        checks += [F.struct(F.lit(n).alias("check"), F.lit(table).alias("table")) for n in names]
    expected = networks.select("network", F.explode(F.array(*checks)).alias("_c")).select("network", "_c.*")
    return expected.join(found, on=["network", "check", "table"], how="left").select(
        "network", "check", "table", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("violations", F.lit(0)).alias("violations"), F.coalesce("passed", F.lit(True)).alias("passed"))


def first_numbers(blocks: DataFrame) -> DataFrame:
    """Each network's lowest block number, ``first_number``: chains may start mid-history."""
    return blocks.where(F.col("network").isNotNull()).groupBy("network").agg(F.min("number").alias("first_number"))


def constraint_rules() -> list[tuple[str, str, Column]]:
    """The twelve write-time constraints: (constraint, table, predicate that must hold).

    Lifetime totals of a group start at its first member: the lowest number
    from the network's ``first_number`` up that belongs to the group.
    """
    start = _c("first_number") + F.pmod(_c("group_3") - _c("first_number"), F.lit(1000))
    rules = []
    for interval in ("hour", "day"):
        t = f"stats_{interval}"
        rules.append((f"{t}_min_first", t, _c("min") == _c("first")))
        rules.append((f"{t}_max_last", t, _c("max") == _c("last")))
        rules.append((f"{t}_sum", t, _c("sum") * 2 == (_c("max") - _c("min") + 1).cast("decimal(38,0)")
                      * (_c("max") + _c("min"))))
    for t in ("group_1_hour", "group_2_hour", "group_3_hour", "groups_hour"):
        rules.append((f"{t}_first_last", t, _c("first") <= _c("last")))
    rules.append(("groups_hour_total_min_max", "groups_hour",
                  (_c("total_min") == start) & (_c("total_max") == _c("max"))
                  & (_c("total_first") == start) & (_c("total_last") == _c("max"))))
    rules.append(("groups_hour_total_count_sum", "groups_hour",
                  _c("total_sum") * 2 == (_c("total_count") * (start * 2 + (_c("total_count") - 1) * 1000))
                  .cast("decimal(38,0)")))
    order = ["stats_hour_min_first", "stats_day_min_first", "stats_hour_max_last", "stats_day_max_last",
             "stats_hour_sum", "stats_day_sum", "group_1_hour_first_last", "group_2_hour_first_last",
             "group_3_hour_first_last", "groups_hour_first_last", "groups_hour_total_min_max",
             "groups_hour_total_count_sum"]
    by_name = {r[0]: r for r in rules}
    return [by_name[n] for n in order]


def constraint_report(tables: dict[str, DataFrame], networks: DataFrame) -> DataFrame:
    """(network, constraint, table, violations, passed) for the constraints on ``tables``; null checks pass.

    ``networks(network, first_number)`` holds one row per network.
    """
    out = None
    rules = [r for r in constraint_rules() if r[1] in tables]
    for table in dict.fromkeys(t for _, t, _ in rules):
        mine = [(n, p) for n, t, p in rules if t == table]
        agg = (tables[table].join(F.broadcast(networks), on="network").groupBy("network")
               .agg(*[F.count_if(~p).alias(n) for n, p in mine]))
        full = networks.join(agg, on="network", how="left")
        part = full.select("network", F.explode(F.array(*[
            F.struct(F.lit(n).alias("constraint"), F.coalesce(F.col(n), F.lit(0)).alias("violations"))
            for n, _ in mine])).alias("_r"))
        part = part.select("network", F.col("_r.constraint").alias("constraint"), F.lit(table).alias("table"),
                           F.col("_r.violations").alias("violations"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("passed", F.col("violations") == 0)


class ConstraintViolation(RuntimeError):
    """Raised before a write when a rollup breaks a constraint."""


def enforce(report_rows: list, what: str = "rollups") -> None:
    """Raise naming the first broken constraint of a collected constraint report."""
    order = [n for n, _, _ in constraint_rules()]
    broken = sorted((r for r in report_rows if not r["passed"]),
                    key=lambda r: (r["network"], order.index(r["constraint"])))
    if broken:
        r = broken[0]
        raise ConstraintViolation(
            f"{what} of {r['network']} break {r['constraint']} on {r['table']} ({r['violations']} rows)")


def check_unique_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys held by more than one row."""
    return df.groupBy(*key).count().where(F.col("count") > 1)


def reference_report(references: dict[str, tuple[DataFrame, str]], entities: dict[str, DataFrame]) -> DataFrame:
    """How many rows of each table name an entity that does not exist, or none.

    ``references`` maps ``table.column`` to the table and the name of the
    entity its column refers to; ``entities`` maps that name to its
    ``(network, value)`` rows.  Rows are counted per value before any join,
    and one join resolves all references.
    """
    def union(parts: list[DataFrame]) -> DataFrame:
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    used = union([df.groupBy("network", F.col(name.split(".")[1]).alias("value")).agg(F.count(F.lit(1)).alias("n"))
                  .select("network", "value", "n", F.lit(name).alias("reference"), F.lit(entity).alias("entity"))
                  for name, (df, entity) in references.items()])
    known = union([df.select("network", "value", F.lit(entity).alias("entity")) for entity, df in entities.items()]).distinct()
    resolved = used.join(known.withColumn("found", F.lit(True)), ["network", "entity", "value"], "left")
    return resolved.groupBy("network", "reference").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("found").isNull(), F.col("n")).otherwise(0)).alias("dangling")).withColumn(
        "passed", F.col("dangling") == 0)


def check_required(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null counts of required columns, one row."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def block_feed_quality(blocks: DataFrame) -> DataFrame:
    """Per network: repeats, conflicting copies, missing required fields, nulls and gaps.

    Three aggregations, each on the previous one's output: whole rows with
    their multiplicity, then numbers, then networks.
    """
    cols = blocks.columns
    whole = blocks.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_number = whole.groupBy("network", "number").agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_variants"),
        F.sum(F.when(F.col("hash").isNull() | F.col("timestamp").isNull(), F.col("_n")).otherwise(0)).alias("_missing"),
        F.count_if(F.col("author").isNull()).alias("_null_author"),
        F.count_if(F.col("gas_used").isNull()).alias("_null_gas"),
        F.count_if(F.col("parent_hash").isNull()).alias("_null_parent"))
    per_net = per_number.groupBy("network").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count("number").alias("blocks"),
        F.sum("_variants").cast("long").alias("_distinct_rows"),
        F.count_if(F.col("_variants") > 1).alias("conflicting_numbers"),
        F.sum("_missing").cast("long").alias("missing_required"),
        F.sum("_null_author").cast("long").alias("null_author"),
        F.sum("_null_gas").cast("long").alias("null_gas_used"),
        F.sum("_null_parent").cast("long").alias("null_parent_hash"),
        F.min("number").alias("first_number"),
        F.max("number").alias("last_number"))
    return per_net.select(
        "network", "rows", "blocks", (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
        "conflicting_numbers", "missing_required", "null_author", "null_gas_used", "null_parent_hash",
        "first_number", "last_number",
        (F.col("last_number") - F.col("first_number") + 1 - F.col("blocks")).alias("missing_numbers"))


def log_feed_quality(logs: DataFrame, blocks: DataFrame, topic: bytes) -> DataFrame:
    """Per network: repeats, Transfer-topic logs, malformed ones, anonymous logs, missing or mismatched blocks.

    Copies of a log are identical, so each row's flags are computed before the
    shuffle and only the key, the block hash and three booleans travel, never
    the topics or the (possibly large) data payload.
    """
    is_transfer = F.coalesce(F.col("topic0") == F.lit(bytearray(topic)), F.lit(False))
    flags = logs.select(
        "network", "block_number", "log_index", "block_hash",
        is_transfer.alias("_transfer"),
        (is_transfer & transfer_defect().isNotNull()).alias("_malformed"),
        F.col("topic0").isNull().alias("_anonymous"))
    per_log = flags.groupBy("network", "block_number", "log_index").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("block_hash").alias("block_hash"),
        F.bool_or("_transfer").alias("_transfer"), F.bool_or("_malformed").alias("_malformed"),
        F.bool_or("_anonymous").alias("_anonymous"))
    block_hashes = (blocks.select("network", F.col("number").alias("block_number"), F.col("hash").alias("_bh"))
                    .dropDuplicates(["network", "block_number"]).withColumn("_present", F.lit(True)))
    joined = per_log.join(block_hashes, on=["network", "block_number"], how="left")
    present = F.col("_present").isNotNull()
    return joined.groupBy("network").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("logs"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.count_if("_transfer").alias("transfer_topic"),
        F.count_if("_malformed").alias("malformed"),
        F.count_if("_anonymous").alias("anonymous"),
        F.count_if(~present).alias("missing_block"),
        F.count_if(present & ~F.col("block_hash").eqNullSafe(F.col("_bh"))).alias("hash_mismatch"))


__all__ = ["Rule", "audit_report", "constraint_report", "enforce", "boundary_blocks", "block_feed_quality",
           "log_feed_quality", "check_unique_key", "reference_report", "check_required", "epoch_day"]

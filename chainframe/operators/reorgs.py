"""The chain tip as it was heard: each time the head moved to another branch, and how many blocks that undid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainframe.operators.forks import HEADER, linked_headers
from chainframe.sources.store import stored


def heads_heard(headers: DataFrame) -> DataFrame:
    """The headers that became the head when they were seen, with the number of the head before (null for the first).

    A header becomes the head if its number is above all seen before it.  That
    maximum is taken over hours first, so a chain is never sorted in one task.
    """
    hour = F.date_trunc("hour", "seen_at").alias("hour")
    before = Window.partitionBy("network").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = headers.groupBy("network", hour).agg(F.max("number").alias("top")).select(
        "network", "hour", F.max("top").over(before).alias("earlier"))
    within = Window.partitionBy("network", "hour").orderBy("seen_at", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return (headers.withColumn("hour", hour).join(hours, ["network", "hour"])
            .withColumn("old_number", F.greatest("earlier", F.max("number").over(within)))
            .where("old_number IS NULL OR number > old_number").drop("hour", "earlier"))


def _doubled(jumps: DataFrame) -> DataFrame:
    """Jumps twice as long; those that would leave the known headers are gone."""
    further = jumps.select("network", F.col("hash").alias("jump"), F.col("jump").alias("next"))
    return jumps.join(further, ["network", "jump"]).select(*HEADER, F.col("next").alias("jump"))


def _jumped(rows: DataFrame, column: str, jumps: DataFrame) -> DataFrame:
    """``rows`` with ``<column>_up``, where the jump from the header in ``column`` leads; null if nowhere."""
    return rows.join(jumps.select("network", F.col("hash").alias(column), F.col("jump").alias(f"{column}_up")),
                     ["network", column], "left")


def reorg_history(announced: DataFrame, path: str) -> DataFrame:
    """One row per reorg: the new head, the old one, and the highest header that both build on.

    Most heads build straight on the one before and are done.  From the others
    the walk down the parents is made in jumps of 1, 2, 4, ... headers: first
    to the old head's number, then down both branches while they differ.  Two
    branches can differ only at numbers with several headers, so the second
    walk joins with those alone, and its rounds grow with the logarithm of the
    longest such stretch.  ``fork_number`` and ``undone`` are null where the
    branches share no header.  Steps are stored under ``path``.
    """
    headers = stored(linked_headers(announced), f"{path}/linked")
    heads = stored(heads_heard(headers), f"{path}/heads")
    old = heads.select("network", F.col("number").alias("old_number"), F.col("hash").alias("old_hash"))
    moves = stored(heads.join(old, ["network", "old_number"]).where("NOT parent <=> old_hash").select(
        *HEADER, "number", "seen_at", "old_hash", "old_number", F.col("hash").alias("here"), F.col("old_hash").alias("there")),
        f"{path}/moves")

    parents = headers.where("parent IS NOT NULL").select(*HEADER, F.col("parent").alias("jump"))
    farthest = moves.agg(F.max(F.col("number") - F.col("old_number"))).first()[0] or 0
    jumps = parents
    for k in range(farthest.bit_length()):
        jumps = stored(_doubled(jumps), f"{path}/down{k}") if k else parents
        due = (F.col("number") - F.col("old_number")).bitwiseAND(F.lit(1 << k)) != 0
        moves = _jumped(moves, "here", jumps).withColumn("here", F.when(due, F.col("here_up")).otherwise(F.col("here"))).drop("here_up")
    moves = stored(moves.where("NOT here <=> old_hash").withColumn("steps", F.lit(0).cast("long")), f"{path}/reorgs")

    contested = headers.where("contested")
    inside = contested.select("network", F.col("hash").alias("jump"))
    levels = [stored(contested.select(*HEADER, F.col("parent").alias("jump")).join(inside, ["network", "jump"], "left_semi"),
                     f"{path}/apart0")]
    while not levels[-1].isEmpty():
        levels.append(stored(_doubled(levels[-1]), f"{path}/apart{len(levels)}"))
    for k in reversed(range(len(levels) - 1)):
        apart = F.coalesce(F.col("here_up") != F.col("there_up"), F.lit(False))
        moves = _jumped(_jumped(moves, "here", levels[k]), "there", levels[k]).select(
            *HEADER, "number", "seen_at", "old_hash", "old_number",
            *[F.when(apart, F.col(f"{c}_up")).otherwise(F.col(c)).alias(c) for c in ("here", "there")],
            (F.col("steps") + F.when(apart, 1 << k).otherwise(0)).alias("steps"))
    undone = F.when(F.col("here_up") == F.col("there_up"), F.col("steps") + 1)
    return _jumped(_jumped(moves, "here", parents), "there", parents).select(
        *HEADER, "number", "seen_at", "old_hash", "old_number",
        (F.col("old_number") - undone).alias("fork_number"), undone.alias("undone"))

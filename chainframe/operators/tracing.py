"""Following funds through transfers: who can have received money that started at given wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainframe.schemas import ZERO_ADDRESS
from chainframe.sources.store import VersionedTable, stored
from chainframe.sources.tables import lit_bytes

FROM_THE_START = -1


def money_moves(transfers: DataFrame) -> DataFrame:
    """Transfers that carry funds between two wallets: mints, burns and zero values are left out."""
    zero = lit_bytes(ZERO_ADDRESS)
    return transfers.where((F.col("value") > 0) & (F.col("from_address") != zero) & (F.col("to_address") != zero)).select(
        "network", "id", "from_address", "to_address")


def first_senders(moves: DataFrame) -> DataFrame:
    """Each network's sender of the earliest move."""
    return moves.groupBy("network").agg(F.min_by("from_address", "id").alias("address"))


def trace_funds(transfers: DataFrame, path: str, seeds: DataFrame | None = None) -> DataFrame:
    """Every wallet that funds of the ``seeds(network, address)`` can have reached, how, and in how many hops.

    An earliest-arrival search: a wallet passes on only what it sends after it
    was reached, so each round follows the wallets whose arrival the last
    round changed, keeps the earliest incoming transfer of every receiver and
    stops when none gets earlier.  A wallet whose own hops changed is followed
    again.  Each round stores only its changes under ``path``.
    """
    moves = stored(money_moves(transfers), f"{path}/moves")
    reached = VersionedTable(transfers.sparkSession, f"{path}/reached", ["network", "address"])
    seeds = first_senders(moves) if seeds is None else seeds.select("network", "address").distinct()
    changed = reached.write(seeds.select(
        "network", "address", F.lit(0).alias("hops"), F.lit(None).cast("binary").alias("source"),
        F.lit(FROM_THE_START).cast("long").alias("transfer_id")), 0)
    version = 0
    while not changed.isEmpty():
        version += 1
        sources = changed.select("network", F.col("address").alias("from_address"), F.col("hops").alias("_hops"),
                                 F.col("transfer_id").alias("_since"))
        arrivals = (moves.join(sources, ["network", "from_address"]).where(F.col("id") > F.col("_since"))
                    .groupBy("network", F.col("to_address").alias("address"))
                    .agg(F.min(F.struct(F.col("id").alias("transfer_id"), F.col("from_address").alias("source"),
                                        (F.col("_hops") + 1).alias("hops"))).alias("_a"))
                    .select("network", "address", "_a.hops", "_a.source", "_a.transfer_id"))
        known = reached.read(before=version).select("network", "address", F.col("hops").alias("_hops"),
                                                    F.col("transfer_id").alias("_id"))
        earlier = (F.col("_id").isNull() | (F.col("transfer_id") < F.col("_id"))
                   | ((F.col("transfer_id") == F.col("_id")) & (F.col("hops") != F.col("_hops"))))
        changed = reached.write(arrivals.join(known, ["network", "address"], "left").where(earlier).drop("_hops", "_id"), version)
    return reached.read().select("network", "address", "hops", "source",
                                 F.when(F.col("transfer_id") >= 0, F.col("transfer_id")).alias("transfer_id"))

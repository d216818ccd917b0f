"""Generated ids and composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_id(block, position=None) -> Column:
    """Time-series order id: the block number in the high 32 bits, a position below.

    Increases with (block, position) and needs no global ordering pass.
    """
    base = F.shiftleft(_col(block).cast("long"), 32)
    return base if position is None else base + _col(position).cast("long")


def wallet_key(token, address) -> Column:
    """40-byte balance key: the token's bytes followed by the wallet's."""
    return F.concat(_col(token), _col(address))

"""Decoding ABI-encoded event fields as native column expressions.

Indexed inputs sit in topics (addresses left-padded to 32 bytes); the other
inputs sit in ``data`` as 32-byte big-endian words.  Everything here stays a
JVM expression, so decoding runs inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainframe.schemas import AMOUNT

TWO_64 = 2 ** 64
# 10^38 split into 64-bit halves: the largest raw value a decimal(38,0) holds is just below it.
LIMIT_38_HIGH, LIMIT_38_LOW = divmod(10 ** 38, TWO_64)

_LIMB = "decimal(20,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def topic_address(topic) -> Column:
    """The 20-byte address held in the low bytes of a 32-byte topic."""
    return F.substring(_col(topic), 13, 20)


def word(data, index: int = 0) -> Column:
    """The ``index``-th 32-byte word of ``data``."""
    return F.substring(_col(data), 1 + 32 * index, 32)


def word_limbs(w) -> list[Column]:
    """A 32-byte word as four unsigned 64-bit limbs, most significant first, as decimals."""
    w = _col(w)
    return [F.conv(F.hex(F.substring(w, 1 + 8 * i, 8)), 16, 10).cast(_LIMB) for i in range(4)]


def below_1e38(w) -> Column:
    """True when the unsigned word is below 10^38, so it fits decimal(38,0)."""
    l0, l1, l2, l3 = word_limbs(w)
    high = F.lit(Decimal(LIMIT_38_HIGH)).cast(_LIMB)
    low = F.lit(Decimal(LIMIT_38_LOW)).cast(_LIMB)
    return (l0 == 0) & (l1 == 0) & ((l2 < high) | ((l2 == high) & (l3 < low)))


def decode_amount(w) -> Column:
    """An unsigned 256-bit word as an exact decimal(38,0); null when it does not fit."""
    _, _, l2, l3 = word_limbs(w)
    value = l2 * F.lit(Decimal(TWO_64)).cast(_LIMB) + l3
    return F.when(below_1e38(w), value.cast(AMOUNT))


def is_word(c) -> Column:
    """Exactly 32 bytes."""
    return F.coalesce(F.length(_col(c)) == 32, F.lit(False))


def transfer_defect(topic1="topic1", topic2="topic2", topic3="topic3", data="data") -> Column:
    """First reason a Transfer-topic log cannot be decoded as an ERC-20 transfer, else null."""
    return (F.when(~is_word(topic1), F.lit("topic1"))
            .when(~is_word(topic2), F.lit("topic2"))
            .when(_col(topic3).isNotNull(), F.lit("topic3"))
            .when(~is_word(data), F.lit("data")))

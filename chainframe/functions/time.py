"""UTC time buckets on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainframe.schemas import INTERVALS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(seconds, duration: int) -> Column:
    """Start of the UTC bucket of ``duration`` seconds holding ``seconds`` (epoch)."""
    s = _col(seconds)
    return s - F.pmod(s, F.lit(duration))


def bucket_ts(seconds, duration: int) -> Column:
    """The bucket start as a timestamp."""
    return F.timestamp_seconds(bucket_start(seconds, duration))


def epoch_day(seconds) -> Column:
    """The UTC date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def time_bucket(ts, interval: str) -> Column:
    """Start of the UTC ``hour`` or ``day`` holding a timestamp, as a timestamp."""
    return bucket_ts(F.unix_seconds(_col(ts)), INTERVALS[interval])

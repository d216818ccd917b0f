"""Compare a Spark result with a DuckDB result of the same query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from chainframe.schemas import CHAIN_BLOCKS

TABLE_NAMES = ["chain_blocks", "chain_heads", "chain_logs", "token_config", "event_topics", "time_probes", "balance_checkpoint"]


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every raw table as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(f"{float(v):.9g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    """Empty when both are the same multiset, else a short description of the difference."""
    g, w = Counter(got), Counter(want)
    if g == w:
        return ""
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return (f"spark {len(got)} rows, duckdb {len(want)} rows\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}")


def dense_headers(spark, starts: dict[str, int], lost: dict[str, int] | None = None):
    """2,500 headers a minute apart per network from its start number on, without the ``lost`` number."""
    rows = [(number.to_bytes(32, "big"), net, number, 1772323200 + 60 * i) + (None,) * 11
            for net, first in starts.items() for i, number in enumerate(range(first, first + 2500)) if number != (lost or {}).get(net)]
    return spark.createDataFrame(rows, CHAIN_BLOCKS)

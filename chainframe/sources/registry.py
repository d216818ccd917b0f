"""Token registry: parse the raw per-network token config lines.

Each file line is ``NAME ADDRESS START_BLOCK SYMBOL DECIMALS``, separated by
runs of spaces or tabs.  Blank lines and ``#`` comments are skipped; other
lines that do not fit the format are rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ADDRESS = r"^0[xX][0-9a-fA-F]{40}$"
_UNSIGNED = r"^[0-9]+$"


def parse_config_lines(config: DataFrame) -> DataFrame:
    """Every non-blank, non-comment line with its parsed fields and a reject reason (null when valid)."""
    trimmed = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    lines = (config.select("network", "line_no", "line", trimmed.alias("_body"))
             .where((F.col("_body") != "") & ~F.col("_body").startswith("#")))
    fields = F.split(F.col("_body"), r"\s+")
    parsed = lines.select(
        "network", "line_no", "line",
        F.size(fields).alias("_n"),
        F.get(fields, 0).alias("name"),
        F.get(fields, 1).alias("_address"),
        F.get(fields, 2).alias("_start"),
        F.get(fields, 3).alias("symbol"),
        F.get(fields, 4).alias("_decimals"),
    )
    start = F.when(F.col("_start").rlike(_UNSIGNED), F.expr("try_cast(_start AS BIGINT)"))
    decimals = F.when(F.col("_decimals").rlike(_UNSIGNED), F.expr("try_cast(_decimals AS INT)"))
    reason = (F.when(F.col("_n") != 5, F.lit("fields"))
              .when(~F.col("_address").rlike(_ADDRESS), F.lit("address"))
              .when(start.isNull(), F.lit("start_block"))
              .when(decimals.isNull(), F.lit("decimals")))
    return parsed.select(
        "network", "line_no", "line", "name",
        F.when(F.col("_n") == 5, F.unhex(F.substring(F.col("_address"), 3, 40))).alias("address"),
        start.alias("start_block"), "symbol", decimals.alias("decimals"),
        reason.alias("reason"),
    )


def token_registry(config: DataFrame) -> DataFrame:
    """One tracked token per network and address; the lowest line number wins.

    Columns: network, address, name, start_block, symbol, decimals.
    """
    valid = parse_config_lines(config).where(F.col("reason").isNull())
    first = valid.groupBy("network", "address").agg(
        F.min(F.struct("line_no", "name", "start_block", "symbol", "decimals")).alias("_first"))
    return first.select(
        "network", "address", "_first.name", "_first.start_block", "_first.symbol", "_first.decimals")


def rejected_config_lines(config: DataFrame) -> DataFrame:
    """Config lines that are neither blank, comments nor valid tokens, with the reason."""
    return (parse_config_lines(config).where(F.col("reason").isNotNull())
            .select("network", "line_no", "line", "reason"))

"""Entity references and header normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_reference(df: DataFrame, column: str, entity: DataFrame, entity_key: str = "id",
                      scope: list[str] | None = None, prefix: str | None = None) -> DataFrame:
    """Attach the fields of the entity each row's ``column`` names (left join; unresolved rows keep nulls).

    ``scope`` lists columns both sides share (such as ``network``), so a key is
    resolved within its own network.  Entity fields are prefixed with
    ``prefix`` (default: the reference column's name and an underscore).
    """
    scope = scope or []
    prefix = f"{column}_" if prefix is None else prefix
    fields = [c for c in entity.columns if c != entity_key and c not in scope]
    target = entity.select(*scope, F.col(entity_key).alias(column), *[F.col(c).alias(prefix + c) for c in fields])
    return df.join(target, on=[*scope, column], how="left")


def normalize_header(blocks: DataFrame) -> DataFrame:
    """Headers with fixed-width integer number and time, and the block time as a UTC timestamp."""
    return blocks.withColumn("number", F.col("number").cast("long")).withColumn(
        "timestamp", F.col("timestamp").cast("long")).withColumn("time", F.timestamp_seconds("timestamp"))

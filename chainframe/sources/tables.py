"""Declared-schema scans of the raw chain tables.

Tables live under one root folder as ``<root>/<name>.parquet`` (a file or a
folder of part files).  Every read uses the declared schema, so no inference
runs and a drifted file fails loudly instead of changing types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainframe.schemas import TABLES, TRANSFER_SIGNATURE


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet file or a folder of arriving Parquet files as a stream, oldest file first.

    A single file is matched through a one-file glob so the file source can
    track it like a folder of arriving parts.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    head, tail = path.rstrip("/").rsplit("/", 1)
    return reader.option("basePath", head).parquet(f"{head}/{tail[:-1]}[{tail[-1]}]")


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def select_network(df: DataFrame, network: str, column: str = "network") -> DataFrame:
    """Rows of one network; an unknown network is an error, not an empty result."""
    picked = df.where(F.col(column) == F.lit(network))
    if picked.limit(1).count() == 0:
        raise ValueError(f"unknown network: {network!r}")
    return picked


def topic_of(event_topics: DataFrame, signature: str = TRANSFER_SIGNATURE) -> bytes:
    """The topic0 of a known event, read from the small fixed topic table.

    Returned as a value so that the log filter is a literal the Parquet
    reader can push down and test against row-group statistics.
    """
    rows = event_topics.where(F.col("signature") == F.lit(signature)).select("topic0").limit(2).collect()
    if len(rows) != 1 or rows[0][0] is None:
        raise ValueError(f"event_topics must hold exactly one topic for {signature}")
    return bytes(rows[0][0])


@dataclass
class ChainTables:
    """Lazy handles on the raw tables under one root folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def transfer_topic(self) -> bytes:
        if "_topic" not in self._cache:
            self._cache["_topic"] = topic_of(self.event_topics)
        return self._cache["_topic"]


def lit_bytes(value: bytes) -> Column:
    return F.lit(bytearray(value))

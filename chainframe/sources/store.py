"""Table sinks on plain Parquet: immutable appends, keyed upserts and versioned batches.

Parquet has no MERGE, so keyed tables are stored as versions: each write
goes to its own folder ``v=<version>`` and readers keep the newest row per
key.  A version folder counts only once its ``_SUCCESS`` marker exists (the
Parquet committer writes it last), and rewriting the same version replaces
it, so replaying a batch is harmless; a version folder is only ever written
by the table's own job.  Plain table writes refuse an existing path.  A
snapshot ``s=<version>`` holds the whole table as of that version, so readers
never open more than the versions written since the last snapshot.

Paths go through Hadoop's FileSystem API, so the same code works on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet; by default refuse a path that already exists rather than replace it."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, so that later steps start from the stored rows."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, path))


def append_immutable(spark: SparkSession, df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append rows whose key is not stored yet; a stored key is never rewritten.

    Returns the stored table.  Keys repeated inside ``df`` are an error, raised
    by the write itself, so ``df`` is computed once.
    """
    repeats = F.count(F.lit(1)).over(Window.partitionBy(*key))
    problem = F.concat(F.lit(f"key {key} repeats in the rows to append: "), F.to_json(F.struct(*key)))
    new = df.withColumn("_once", F.when(repeats > 1, F.raise_error(problem)).otherwise(F.lit(True)).cast("boolean")).where("_once")
    if path_exists(spark, path):
        new = new.join(spark.read.parquet(path).select(*key), on=key, how="left_anti")
    new.drop("_once").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def upsert_entities(current: DataFrame, updates: DataFrame, key: list[str], order_by: str) -> DataFrame:
    """Insert or replace mutable rows by key: the row with the highest ``order_by`` wins."""
    both = current.unionByName(updates, allowMissingColumns=True)
    w = Window.partitionBy(*key).orderBy(F.desc(order_by))
    return both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


BLOCK_RANGE = "block_range"
BLOCKS_PER_RANGE = 100_000


def block_range(number: str) -> Column:
    """The range of 100,000 blocks that a block number is in, as text."""
    return F.floor(F.col(number) / BLOCKS_PER_RANGE).cast("string")


class VersionedTable:
    """A keyed table stored as numbered versions; the newest version of a key wins.

    With ``append_only`` every key is written once (callers anti-join new rows
    against the stored keys), so reads need no newest-per-key step.
    Partition columns have ``partition_type``; Spark would guess it from the
    folder names and read a network named ``01`` as a number.  With
    ``ranges_of``, a block number, rows are also stored by ranges of it, and
    :meth:`near` reads only the networks' ranges that some rows touch.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], append_only: bool = False,
                 partition_by: list[str] | None = None, snapshot_every: int = 16,
                 partition_type: DataType = StringType(), ranges_of: str | None = None):
        self.spark, self.path, self.key = spark, path, key
        self.append_only = append_only
        self.partition_by = partition_by or []
        self.snapshot_every = snapshot_every
        self.partition_type = partition_type
        self.ranges_of = ranges_of
        if ranges_of:
            self.partition_by = [*self.partition_by, BLOCK_RANGE]

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def snapshot_path(self, version: int) -> str:
        return f"{self.path}/s={version:012d}"

    def _committed(self, prefix: str) -> list[int]:
        out = []
        for name in list_children(self.spark, self.path):
            if name.startswith(prefix) and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[len(prefix):]))
        return sorted(out)

    def _has_data(self, path: str) -> bool:
        """An empty write leaves only markers; such a version holds no rows to read."""
        return any(not n.startswith(("_", ".")) for n in list_children(self.spark, path))

    def _parquet(self, base: str, *paths: str) -> DataFrame:
        reader = self.spark.read.option("basePath", base)
        fields = [StructField(f.name, self.partition_type if f.name in self.partition_by else f.dataType)
                  for f in reader.parquet(*paths).schema]
        return reader.schema(StructType(fields)).parquet(*paths)

    def committed_versions(self) -> list[int]:
        return self._committed("v=")

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Store ``df`` as ``version`` (replacing it) and return the stored rows, columns in ``df``'s order."""
        rows = df.withColumn(BLOCK_RANGE, block_range(self.ranges_of)) if self.ranges_of else df
        write_table(rows, self.version_path(version), self.partition_by, mode="overwrite")
        if self.snapshot_every and version > 0 and version % self.snapshot_every == 0:
            self.snapshot(version)
        return self.read_version(version, df.schema)

    def read_version(self, version: int, schema) -> DataFrame:
        """The rows stored as exactly ``version``, with ``schema``'s columns (empty when none)."""
        path = self.version_path(version)
        if not self._has_data(path):
            return self.spark.createDataFrame([], schema)
        return self._parquet(path, path).select(*schema.fieldNames())

    def snapshot(self, version: int) -> None:
        """Store the whole table as of ``version`` so later reads skip older versions."""
        rows = self._newest(self.versions(version + 1))
        if rows is not None:
            write_table(rows, self.snapshot_path(version), self.partition_by, mode="overwrite")

    def versions(self, before: int | None = None) -> DataFrame | None:
        """Stored rows since the newest usable snapshot, with their version ``v``."""
        snaps = [s for s in self._committed("s=") if before is None or s < before]
        base = snaps[-1] if snaps else -1
        picked = [v for v in self.committed_versions() if base < v and (before is None or v < before)
                  and self._has_data(self.version_path(v))]
        parts = []
        if base >= 0 and self._has_data(self.snapshot_path(base)):
            snapshot = self.snapshot_path(base)
            parts.append(self._parquet(snapshot, snapshot).withColumn("v", F.lit(base)))
        if picked:
            paths = [self.version_path(v) for v in picked]
            parts.append(self._parquet(self.path, *paths).withColumn("v", F.col("v").cast("int")))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _newest(self, rows: DataFrame | None) -> DataFrame | None:
        if rows is None:
            return None
        if self.append_only:
            return rows.drop("v")
        w = Window.partitionBy(*self.key).orderBy(F.desc("v"))
        return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "v")

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest row of every key over committed versions below ``before``."""
        rows = self._newest(self.versions(before))
        return None if rows is None else rows.drop(BLOCK_RANGE)

    def last(self, schema: StructType, before: int) -> DataFrame:
        """The newest version below ``before`` alone, for tables that every version stores whole."""
        earlier = [v for v in self.committed_versions() if v < before]
        return self.read_version(earlier[-1], schema) if earlier else self.spark.createDataFrame([], schema)

    def near(self, rows: DataFrame, before: int | None = None) -> DataFrame | None:
        """As :meth:`read`, but only of the block ranges that ``rows`` have on each network; other folders are not opened.

        ``rows`` hold ``network`` and the block number; a micro-batch touches
        few ranges, whatever the heights of its chains.
        """
        stored = self.versions(before)
        if stored is None:
            return None
        touched: dict[str, list[str]] = {}
        for network, part in rows.select("network", block_range(self.ranges_of)).distinct().collect():
            touched.setdefault(network, []).append(part)
        wanted = F.lit(False)
        for network, parts in touched.items():
            wanted = wanted | ((F.col("network") == network) & F.col(BLOCK_RANGE).isin(parts))
        return self._newest(stored.where(wanted)).drop(BLOCK_RANGE)

    def read_or_empty(self, schema, before: int | None = None) -> DataFrame:
        rows = self.read(before)
        return rows if rows is not None else self.spark.createDataFrame([], schema)

"""Streaming laws: the stored tables equal the batch results whatever the batch
boundaries, across a stop and restart, with repeated deliveries across batches
and with a replayed batch."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chainframe.plans import blocks, transfers
from chainframe.operators import quality
from chainframe.operators.balances import blocks_before
from chainframe.operators.transfers import TRANSFER_COLUMNS
from chainframe.plans.transfers import run_transfer_index
from chainframe.schemas import CHAIN_BLOCKS, CHAIN_LOGS
from chainframe.sources.store import VersionedTable
from chainframe.streaming import blocks as sb
from tests.compare import dense_headers, diff_rows, spark_rows


def write_parts(spark, df, folder: str, parts: int, seed: int) -> None:
    """Write ``df`` as ``parts`` files in a pseudo-random arrival order (one write per file)."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(parts)))
    for i in range(parts):
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def make_feed(spark, root: str, feed: str, parts: int, seed: int = 7) -> None:
    for name, schema in (("chain_blocks", CHAIN_BLOCKS), ("chain_logs", CHAIN_LOGS)):
        df = spark.read.schema(schema).parquet(f"{root}/{name}.parquet")
        # deliver a slice of the rows a second time in a later file
        again = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(13)) == 0)
        write_parts(spark, df.unionByName(again), f"{feed}/{name}.parquet", parts, seed)


def same(got, want):
    assert got.columns == want.columns
    diff = diff_rows(spark_rows(got), spark_rows(want))
    assert not diff, diff


@pytest.fixture(scope="module")
def odd_root(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def feed(spark, odd_root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feed"))
    make_feed(spark, odd_root, path, parts=5)
    return path


def test_block_index_over_many_batches(spark, odd_root, feed, run_dir):
    got = sb.stream_block_index(spark, feed, run_dir, max_files_per_trigger=1)
    same(got, blocks.block_time_index(spark, odd_root))


def test_groups_rollup_over_many_batches(spark, odd_root, feed, run_dir):
    got = sb.stream_cumulative_groups(spark, feed, run_dir, max_files_per_trigger=2)
    same(got, blocks.groups_rollup(spark, odd_root))


@pytest.mark.parametrize("name", ["stats", "groups"])
def test_strict_streams_stop_before_writing_a_broken_batch(spark, run_dir, name):
    t = sb.RollupTables.at(spark, f"{run_dir}/whole", name)
    sb.rollup_headers(t, dense_headers(spark, {"late": 17_000_300}), 0, strict=True)
    assert {r["passed"] for r in t.report.read().collect()} == {True}
    t = sb.RollupTables.at(spark, f"{run_dir}/gap", name)
    with pytest.raises(quality.ConstraintViolation, match="late break"):
        sb.rollup_headers(t, dense_headers(spark, {"late": 17_000_300}, {"late": 17_001_330}), 0, strict=True)
    assert t.output.read() is None


def test_stats_survive_stop_and_restart(spark, data_dir, run_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    whole = str(tmp_path / "whole")
    make_feed(spark, root, whole, parts=4, seed=3)
    growing = str(tmp_path / "growing")
    files = sorted(p.name for p in (tmp_path / "whole" / "chain_blocks.parquet").glob("*.parquet"))
    (tmp_path / "growing" / "chain_blocks.parquet").mkdir(parents=True)
    for i, name in enumerate(files):
        shutil.copy(tmp_path / "whole" / "chain_blocks.parquet" / name, tmp_path / "growing" / "chain_blocks.parquet")
        if i == 1:
            sb.stream_block_stats(spark, growing, run_dir, max_files_per_trigger=1)
    got = sb.stream_block_stats(spark, growing, run_dir, max_files_per_trigger=1)
    same(got, blocks.stats_rollup(spark, root))


def test_replayed_batch_writes_the_same(spark, odd_root, feed, run_dir):
    t = sb.RollupTables.at(spark, run_dir, "groups")
    headers = spark.read.schema(CHAIN_BLOCKS).parquet(f"{feed}/chain_blocks.parquet")
    first, second = headers.randomSplit([0.5, 0.5], seed=1)
    sb.rollup_headers(t, first, 0)
    sb.rollup_headers(t, second, 1)
    sb.rollup_headers(t, second, 1)
    same(sb.rollup_result(t), blocks.groups_rollup(spark, odd_root))


def test_block_index_from_a_start_block(spark, odd_root, run_dir):
    headers = spark.read.schema(CHAIN_BLOCKS).parquet(f"{odd_root}/chain_blocks.parquet")
    start = headers.agg(F.percentile_approx("number", 0.5)).first()[0]
    for path in blocks.index_blocks(spark, headers, run_dir, start).values():
        assert spark.read.parquet(path).where(F.col("number") < start).isEmpty()
    assert spark.read.parquet(f"{run_dir}/block_time").count() == headers.where(F.col("number") >= start).select("network", "number").distinct().count()


def test_networks_named_like_numbers_stay_text(spark, run_dir):
    table = VersionedTable(spark, f"{run_dir}/t", ["network"], partition_by=["network"])
    table.write(spark.createDataFrame([("1", 1), ("01", 2)], "network string, n int"), 0)
    assert {tuple(r) for r in table.read().select("network", "n").collect()} == {("1", 1), ("01", 2)}


def test_a_batch_reads_only_the_block_ranges_it_touches(spark, run_dir):
    table = VersionedTable(spark, f"{run_dir}/t", ["network", "number"], append_only=True, partition_by=["network"], ranges_of="number")
    schema = "network string, number long"
    stored = [("low", 5), ("low", 250_000), ("high", 17_000_000), ("high", 18_050_000), ("high", 5)]
    for version, row in enumerate(stored):
        table.write(spark.createDataFrame([row], schema), version)
    near = table.near(spark.createDataFrame([("low", 7), ("high", 18_099_999), ("new", 5)], schema))
    assert {tuple(r) for r in near.select("network", "number").collect()} == {("low", 5), ("high", 18_050_000)}
    read = {file.split("/t/")[1].split("/", 1)[1].rsplit("/", 1)[0] for file in near.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert read == {"network=low/block_range=0", "network=high/block_range=180"}
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "block_range" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert set(table.read().columns) == {"network", "number"}

"""Time-bucket rollups and block lookups against brute-force Python over built blocks."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from chainframe.operators import blocks as bk
from chainframe.schemas import CHAIN_BLOCKS

T0 = 1_772_323_200  # 2026-03-01 00:00:00 UTC


def built_blocks(spark):
    """A genesis chain with same-second blocks, a gap and a repeated header, plus a second chain."""
    times = [T0 + 10 * i for i in range(400)] + [T0 + 4000 + 5 * (i // 2) for i in range(300)]
    rows = []
    for n, t in enumerate(sorted(times)):
        rows.append((bytearray(n.to_bytes(32, "big")), "a", n, t, None, bytearray(20), None, None, None, None,
                     None, None, None, None, None))
    rows.append(rows[17])
    rows = [r for r in rows if r[2] != 250]
    for n in range(100):
        rows.append((bytearray((10_000 + n).to_bytes(32, "big")), "b", 17_000_000 + n, T0 + 12 * n, None, None,
                     None, None, None, None, None, None, None, None, None))
    return spark.createDataFrame(rows, CHAIN_BLOCKS)


def brute_groups(rows, duration):
    head = defaultdict(int)
    for net, num, t in rows:
        head[net] = max(head[net], t)
    buckets = defaultdict(list)
    for net, num, t in rows:
        b = t - t % duration
        if b + duration <= head[net]:
            buckets[(net, b, num % 1000)].append(num)
    return buckets


def test_groups_rollup_matches_brute_force(spark):
    blocks = built_blocks(spark)
    uniq = {(r["network"], r["number"], r["timestamp"]) for r in blocks.collect()}
    got = bk.block_rollup(blocks, "groups").collect()
    for interval, d in (("hour", 3600), ("day", 86400)):
        want = brute_groups(uniq, d)
        mine = {(r["network"], int(r["timestamp"].replace(tzinfo=dt.timezone.utc).timestamp()), r["group_3"]): r
                for r in got if r["interval"] == interval}
        assert set(mine) == set(want)
        totals = defaultdict(list)
        for key in sorted(want, key=lambda k: (k[0], k[2], k[1])):
            nums = sorted(want[key])
            r = mine[key]
            assert (r["count"], r["min"], r["max"], int(r["sum"]), r["first"], r["last"]) == (
                len(nums), nums[0], nums[-1], sum(nums), nums[0], nums[-1])
            totals[(key[0], key[2])] += nums
            life = totals[(key[0], key[2])]
            assert (r["total_count"], r["total_min"], r["total_max"], int(r["total_sum"]), r["total_first"],
                    r["total_last"]) == (len(life), min(life), max(life), sum(life), life[0], nums[-1])


def test_block_at_time_matches_brute_force(spark):
    blocks = built_blocks(spark)
    times = bk.block_times(blocks)
    uniq = sorted((r["network"], r["timestamp"], r["number"]) for r in times.collect())
    probe_times = [T0 - 5, T0, T0 + 3, T0 + 3599, T0 + 3600, T0 + 4002, T0 + 4003, T0 + 90_000, None]
    probes = [(i * 10 + j, net, None if t is None else dt.datetime.fromtimestamp(t, dt.timezone.utc))
              for j, net in enumerate(["a", "b", "zzz"]) for i, t in enumerate(probe_times)]
    pdf = spark.createDataFrame(probes, "probe_id long, network string, probe_time timestamp")
    got = {r["probe_id"]: r["number"] for r in bk.block_at_time(pdf, times).collect()}
    for pid, net, ts in probes:
        if ts is None:
            want = None
        else:
            s = int(ts.timestamp())
            cands = [(t, n) for nn, t, n in uniq if nn == net and t <= s]
            want = max(cands)[1] if cands else None
        assert got[pid] == want, (pid, net, ts)


def test_chain_continuity_counts_the_gap(spark):
    blocks = bk.block_entities(built_blocks(spark))
    got = {r["network"]: r.asDict() for r in bk.chain_continuity(blocks).collect()}
    assert got["a"]["gaps"] == 1 and got["b"]["gaps"] == 0
    assert got["a"]["blocks"] == 699


def test_boundary_ranges_are_inclusive_and_half_open(spark):
    times = bk.block_times(built_blocks(spark)).where(F.col("network") == "b")
    assert bk.blocks_by_number(times, 17_000_010, 17_000_019).count() == 10
    assert bk.blocks_by_time(times, T0 + 120, T0 + 240).count() == 10


def test_a_block_at_the_bucket_end_closes_it(spark):
    rows = [(bytearray(n.to_bytes(32, "big")), "c", n, t, None, None, None, None, None, None, None, None, None, None,
             None) for n, t in enumerate([T0, T0 + 1800, T0 + 3600, T0 + 3601])]
    got = bk.block_rollup(spark.createDataFrame(rows, CHAIN_BLOCKS), "stats").collect()
    hours = {int(r["timestamp"].replace(tzinfo=dt.timezone.utc).timestamp()): r for r in got if r["interval"] == "hour"}
    assert set(hours) == {T0}
    assert (hours[T0]["count"], hours[T0]["first"], hours[T0]["last"]) == (2, 0, 1)
    assert not [r for r in got if r["interval"] == "day"]

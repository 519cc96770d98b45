"""Sketch laws and the twelve-row stream goldens."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hotsketch.operators.hotkeys import HotKeyParams, sharded_hot_keys, sliding_windows
from hotsketch.operators.sketch import (
    SketchShape,
    build_sketch,
    estimate,
    sketch_totals,
)

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
TWELVE = [
    (0, 0, "Printers"), (1, 1, "Printers"), (2, 0, "Webcams"), (3, 1, "Basic Cases"),
    (4, 0, "Printers"), (5, 1, "Webcams"), (6, 0, "USB Cables"), (7, 1, "Basic Cases"),
    (8, 0, "Printers"), (9, 1, "Webcams"), (10, 0, "USB Cables"), (11, 1, "Basic Cases"),
]


def _twelve(spark):
    rows = [(t, T0 + dt.timedelta(seconds=t), s, k) for t, s, k in TWELVE]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp, shard int, key string")
    w = df.select("*", sliding_windows(F.col("ts"), 10, 5).alias("w"))
    return w.select(F.unix_seconds(F.col("w.start")).alias("start"), "shard", "key", "ts", "event_id")


def _ranked(spark, width, depth, k, shards_override=None, rows=None):
    df = rows if rows is not None else _twelve(spark)
    res = sharded_hot_keys(df, ["start"], "key", ["ts", "event_id"], HotKeyParams(width=width, depth=depth, k=k))
    out = {}
    for r in res.ranked.orderBy("start", "rank").collect():
        out.setdefault(r.start - int(T0.timestamp()), []).append((r.key, r.estimate))
    return out


def test_twelve_row_heavy_hitters(spark):
    got = _ranked(spark, 10, 5, 2)
    assert got[-5] == [("Printers", 3), ("Webcams", 1), ("Basic Cases", 1)]
    assert got[0] == [("Printers", 4), ("Webcams", 3), ("Basic Cases", 2)]
    assert got[5] == [("Webcams", 2), ("USB Cables", 2), ("Basic Cases", 2), ("Printers", 1)]
    assert got[10] == [("USB Cables", 1), ("Basic Cases", 1)]


def test_twelve_row_alerts(spark):
    got = _ranked(spark, 100, 1, 5)
    assert {s: lst[0] for s, lst in got.items()} == {
        -5: ("Printers", 3), 0: ("Printers", 4), 5: ("Webcams", 2), 10: ("USB Cables", 1)
    }


def test_twelve_row_merged_sketch(spark):
    df = _twelve(spark).where(F.col("start") == int(T0.timestamp()))
    sk = build_sketch(df, "key", SketchShape(10, 5))
    cells = {(r.row, r.col): r.cnt for r in sk.cells.collect()}
    expected = [
        [0, 0, 0, 0, 1, 0, 0, 2, 0, 7],
        [6, 0, 0, 0, 0, 0, 0, 3, 0, 1],
        [2, 0, 1, 0, 4, 0, 0, 0, 3, 0],
        [0, 3, 0, 0, 0, 0, 2, 0, 0, 5],
        [0, 1, 3, 0, 6, 0, 0, 0, 0, 0],
    ]
    for r in range(5):
        assert [cells.get((r, c), 0) for c in range(10)] == expected[r]
    assert sketch_totals(sk).collect()[0].total == 10


def test_collision_case(spark):
    assert _ranked(spark, 10, 1, 2)[0] == [("Webcams", 7), ("Printers", 7), ("Basic Cases", 2)]


def _one_shard(spark, keys, shard=0):
    rows = [(i, T0 + dt.timedelta(seconds=i), shard, k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp, shard int, key string")
    return df.withColumn("start", F.lit(0))


def test_arrival_order_decides_candidates(spark):
    a = sharded_hot_keys(_one_shard(spark, ["Webcams", "Printers"]), ["start"], "key", ["ts", "event_id"],
                         HotKeyParams(width=10, depth=1, k=1)).ranked.collect()
    b = sharded_hot_keys(_one_shard(spark, ["Printers", "Webcams"]), ["start"], "key", ["ts", "event_id"],
                         HotKeyParams(width=10, depth=1, k=1)).ranked.collect()
    assert [(r.key, r.estimate) for r in a] == [("Printers", 2)]
    assert [(r.key, r.estimate) for r in b] == [("Webcams", 2)]


def test_missed_winner(spark):
    s0 = _one_shard(spark, ["Printers"] * 3 + ["Basic Cases"] * 2, 0)
    s1 = _one_shard(spark, ["Webcams"] * 3 + ["Basic Cases"] * 2, 1).withColumn("event_id", F.col("event_id") + 100)
    res = sharded_hot_keys(s0.unionByName(s1), ["start"], "key", ["ts", "event_id"], HotKeyParams(width=10, depth=5, k=1))
    assert [(r.key, r.estimate) for r in res.ranked.orderBy("rank").collect()] == [("Webcams", 3), ("Printers", 3)]


def test_estimate_of_unseen_key_is_zero_on_empty_cells(spark):
    df = spark.createDataFrame([("a",), ("a",)], "k string")
    sk = build_sketch(df, "k", SketchShape(1000, 3))
    keys = spark.createDataFrame([("a",), ("zzz",)], "k string")
    got = dict(estimate(sk, keys, "k").collect())
    assert got["a"] == 2 and got["zzz"] in (0, 2)


def test_groups_counted_over_many_batches_equal_running_estimates(spark):
    from hotsketch.operators.hotkeys import running_estimates, top_k
    from hotsketch.operators.shard_counts import shard_lists
    from hotsketch.operators.sketch import SketchShape

    pick, shape, groups = random.Random(3), SketchShape(4, 3), ["start", "shard"]
    made = [(pick.choice([1, 2, 2, 2, None]), pick.randrange(2), pick.choice("abcdefgé") * 2, i) for i in range(400)]
    rows = spark.createDataFrame(made, "start long, shard int, key string, ts long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = {(r.start, r.shard): ([tuple(c) for c in r.candidates], sorted(map(tuple, r.cells))) for r in shard_lists(rows, groups, "key", ["ts"], shape, 3).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    best, cells = running_estimates(rows, groups, "key", ["ts"], shape)
    expected = {g: ([], []) for g in found}
    for r in top_k(best, groups, 3).orderBy("rank").collect():
        expected[r.start, r.shard][0].append((r.estimate, r.key))
    for r in cells.collect():
        expected[r.start, r.shard][1].append((r.row, r.col, r.n))
    assert len(found) == 6 and found == {g: (c, sorted(n)) for g, (c, n) in expected.items()}

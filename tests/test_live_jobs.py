"""Monitor, product sink, published tables and restart drills.  Worker rows are made up."""

import datetime as dt
import json
import os
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hotsketch.operators import tables
from hotsketch.operators.marks import nth_rows
from hotsketch.plans import  metrics
from hotsketch.sources.tables import WORKER_EVENT_SCHEMA, purchases, worker_events
from hotsketch.streaming import monitor

START = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def handled(seed, runs=((1, 2), (2, 3), (3, 2)), rows=900):
    """Rows of several runs, in order of time, with equal times and a pause."""
    pick, at, out = random.Random(seed), 0, []
    for run, cores in runs:
        at += 5_000_000
        for _ in range(rows):
            at += pick.choice([0, 0, 300, 900, 2_500, 40_000])
            out.append((run, cores, pick.randrange(cores), START + dt.timedelta(microseconds=at), pick.choice(["P1", "P1", None])))
    return out


def plain_samples(rows, every):
    """The collector's rule, one row at a time."""
    seen, out = {}, []
    for run, cores, core, at, _ in rows:
        ms = (at - START) // dt.timedelta(milliseconds=1)
        state = seen.setdefault((run, cores, core), [0, ms, ms])
        state[0] += 1
        if state[0] % every == 0:
            if ms > state[2]:
                out.append((run, cores, core, state[0], every * 1000 / (ms - state[2]), ms - state[1]))
            state[2] = ms
    return out, seen


WORKER = ("run_id", "cores", "core_id")


def samples_under(spark, out):
    return rows_of(spark.read.parquet(f"{out}/samples").select(*WORKER, "events", "eps", "time_ms"))


def test_monitored_tables(spark, small):
    assert rows_of(monitor.stream_monitor(spark, small, rows_per_file=120_000)) == rows_of(worker_events(spark, small))
    live = monitor.stream_throughput_samples(spark, small, every=50, rows_per_file=1500)
    batch = metrics.throughput_samples(spark, small, every=50)
    assert batch.count() > 20 and rows_of(live) == rows_of(batch)


def test_only_workers_that_reach_an_nth_row_are_looked_at_closely(spark, tmp_path, monkeypatch):
    looked_at = []

    def watched(rows, *args):
        looked_at.append({r.core for r in rows.select("core").distinct().collect()})
        return nth_rows(rows, *args)

    monkeypatch.setattr(monitor, "nth_rows", watched)
    step = monitor.batch_monitor(str(tmp_path), {"core": F.col("core")}, "at", 4)
    # Core 2 stops short of its fourth row until the last micro-batch; some rows come twice or name no core.
    batches = [[1, 1, 1, 1, 1, 2, None, None, None, None], [2, 2, 1], [], [None, 1, 1, 2]]
    at = 0
    for i, cores in enumerate(batches):
        rows = []
        for core in cores:
            at += core or 0
            rows.append((core, START + dt.timedelta(seconds=at)))
        step(spark.createDataFrame(rows, "core long, at timestamp"), i)
    assert looked_at == [{1}, set(), set(), {1, 2}]
    found = rows_of(spark.read.parquet(f"{tmp_path}/samples").select("core", "events", "eps", "time_ms"))
    assert found == [(1, 4, 4000 / 3000, 3000), (1, 8, 4000 / 10_000, 13_000), (2, 4, 4000 / 9000, 9000)]
    assert spark.read.parquet(f"{tmp_path}/rows").count() == sum(map(len, batches))
    last = spark.read.parquet(f"{tmp_path}/progress/batch=3").where("core is not null")
    assert rows_of(last.select("core", "rows")) == [(1, 8), (2, 4)]


@pytest.mark.parametrize("every", [50, 100_000])
def test_rows_of_workers_are_never_broadcast(spark, every):
    rows = spark.createDataFrame(handled(1), WORKER_EVENT_SCHEMA)
    plan = nth_rows(rows, list(WORKER), "processed_at", every)._jdf.queryExecution().executedPlan().toString()
    # The right side holds only slices of time with an N-th row.
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and all("BroadcastHashJoin" not in line or every == 100_000 and "BuildRight" in line for line in joins)


def test_run_logs_grow_and_keep_earlier_lines(spark, tmp_path):
    rows, log = handled(2), str(tmp_path / "log")
    table = spark.createDataFrame(rows, WORKER_EVENT_SCHEMA)
    before = metrics.append_runs(spark, table.where("run_id = 1"), log, 50).select("cores", "line_no", "run_id", "line")
    before = rows_of(before)
    after = rows_of(metrics.append_runs(spark, table, log, 50).select("cores", "line_no", "run_id", "line"))
    assert after == rows_of(metrics.append_runs(spark, table, log, 50).select("cores", "line_no", "run_id", "line"))
    assert set(before) < set(after)
    samples, workers = plain_samples(rows, 50)
    expected = []
    for cores, runs in ((2, (1, 3)), (3, (2,))):
        lines = []
        for run in runs:
            first = {w[2]: s[1] for w, s in workers.items() if w[0] == run}
            last = {core: max((r[3] - START) // dt.timedelta(milliseconds=1) for r in rows if (r[0], r[2]) == (run, core)) for core in first}
            made = [(first[c] + t, c, 0, f"{c},{n},{eps:.2f},{t}") for r, _, c, n, eps, t in samples if r == run]
            made += [(last[c], c, 1, f"{c},FINISH,{last[c] - first[c]}ms") for c in first]
            lines += [(run, metrics.HEADER), *[(run, line) for *_, line in sorted(made)]]
        expected += [(cores, i, run, line) for i, (run, line) in enumerate(lines)]
    assert after == sorted(expected, key=repr)


def counts(spark, pairs):
    return spark.createDataFrame(pairs, "k long, v string")


@pytest.mark.parametrize("step", ["publish", "rename"])
def test_a_crash_leaves_the_old_table_whole(spark, tmp_path, monkeypatch, step):
    path, old = str(tmp_path / "table"), [(i, "old") for i in range(50)]
    tables.upsert_by_key(spark, counts(spark, old), path, key=["k"], buckets=4)

    def crash(*args):
        raise RuntimeError("crashed for the test")

    with monkeypatch.context() as broken:
        # Either before the new version is written down, or before it is renamed.
        if step == "publish":
            broken.setattr(tables, "publish", crash)
        else:
            broken.setattr(tables, "json", SimpleNamespace(dumps=crash, loads=json.loads))
        with pytest.raises(RuntimeError, match="crashed"):
            tables.upsert_by_key(spark, counts(spark, [(1, "new"), (99, "new")]), path, key=["k"])
    assert rows_of(tables.read_keyed(spark, path)) == sorted(old, key=repr)
    for _ in range(2):
        table = tables.upsert_by_key(spark, counts(spark, [(1, "new"), (99, "new")]), path, key=["k"], buckets=9)
        assert dict(table.collect()) == dict(old) | {1: "new", 99: "new"} and table.count() == 51
    assert tables.current_version(spark, path).number == 3


def test_a_rewritten_window_is_replaced(spark, small, tmp_path):
    table = str(tmp_path / "lists")
    before = rows_of(metrics.result_sink(spark, small, table))
    assert rows_of(metrics.result_sink(spark, small, table)) == before
    window = tables.read_keyed(spark, table).limit(1)
    changed = metrics.write_window_lists(spark, window.withColumn("hot_keys", F.slice("hot_keys", 1, 0)), table)
    assert changed.count() == len(before) and changed.where(F.size("hot_keys") == 0).count() == 1

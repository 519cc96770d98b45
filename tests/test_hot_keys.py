import datetime as dt

import pandas as pd
import pyarrow.parquet as pq
import pytest

from hotsketch.plans import hot_keys as hk
from hotsketch.sources.tables import PURCHASE_SCHEMA
from tests import model

UTC = dt.timezone.utc


def _windows(ts: dt.datetime, size_s: int, slide_s: int):
    us = int(ts.timestamp() * 1_000_000) if ts.tzinfo else int(ts.replace(tzinfo=UTC).timestamp() * 1_000_000)
    size, slide = size_s * 1_000_000, slide_s * 1_000_000
    last = us - us % slide
    starts = [last - i * slide for i in range(size // slide) if last - i * slide + size > us]
    return starts


def _model_rows(tables_dir, key="category", size_s=10, slide_s=5):
    ev = pq.read_table(f"{tables_dir}/purchase_events.parquet").to_pandas()
    rows = []
    for r in ev.itertuples(index=False):
        k = model.clean(r.category) if key == "category" else r.product_id
        if k is None:
            continue
        et = r.event_time.to_pydatetime()
        for start in _windows(et, size_s, slide_s):
            order = (et, r.event_id, r.ingest_time.to_pydatetime())
            rows.append((start, order, r.event_id, k))
    return rows


def _as_us(t):
    ts = pd.Timestamp(t)
    return int((ts.tz_localize(None) if ts.tzinfo is None else ts).timestamp() * 1_000_000)


@pytest.mark.parametrize("splits", [None, 4])
def test_heavy_hitters_match_sequential_model(spark, small, splits):
    got = hk.heavy_hitters(spark, small, splits=splits).toPandas()
    expected = model.heavy_hitters(_model_rows(small), 10, 5, 10, 2)
    exp_rows = [
        (start, rank, key, est) for start, lst in expected.items() for rank, key, est in lst
    ]
    exp = pd.DataFrame(exp_rows, columns=["start", "rank", "key", "estimate"]).sort_values(["start", "rank"])
    got["start"] = got["window_start"].map(_as_us)
    got = got.sort_values(["start", "rank"])
    assert len(got) == len(exp)
    assert got[["start", "rank", "key", "estimate"]].values.tolist() == exp.values.tolist()


def test_local_candidates_are_ranked_and_bounded(spark, small):
    loc = hk.local_candidates(spark, small).toPandas()
    assert loc.groupby(["window_start", "shard"]).size().max() <= 2
    assert set(loc["rank"]) <= {1, 2}


def test_candidate_k_tuning_stops_at_first_full_k(spark, small):
    out = hk.candidate_k_tuning(spark, small).orderBy("k").toPandas()
    assert list(out["k"]) == list(range(1, len(out) + 1))
    assert out["chosen"].sum() <= 1
    if out["chosen"].any():
        assert out.iloc[-1]["chosen"] and out.iloc[-1]["missed"] == 0


def test_department_days_match_sequential_model(spark, small):
    got = hk.hot_categories_by_department(spark, small).toPandas()
    ev = pq.read_table(f"{small}/purchase_events.parquet").to_pandas()
    rows = []
    for r in ev.itertuples(index=False):
        if r.category is None or r.category == "":
            continue
        et = r.event_time.to_pydatetime()
        group = (r.category.split("|")[0], et.astimezone(UTC).date())
        rows.append((group, (et, r.event_id, r.ingest_time.to_pydatetime()), r.event_id, model.clean(r.category)))
    expected = model.heavy_hitters(rows, 10, 5, 10, 2)
    exp = sorted((d, day, rank, key, est) for (d, day), lst in expected.items() for rank, key, est in lst)
    mine = sorted(
        (r.department, r.day, int(r.rank), r.key, int(r.estimate)) for r in got.itertuples(index=False)
    )
    assert mine == exp


def test_slices_sized_from_density():
    from hotsketch.operators.hotkeys import ROWS_PER_SLICE, HotKeyParams

    small = HotKeyParams(size_s=86400, slide_s=86400).sized_for(1_000_000, 7 * 86400)
    assert small.slices == 1
    big = HotKeyParams(size_s=86400, slide_s=86400).sized_for(10**12, 7 * 86400)
    per_group = 10**12 / 7 / 10
    assert big.slices >= per_group / ROWS_PER_SLICE
    assert HotKeyParams(splits=3).sized_for(10**12, 1).slices == 3


def test_results_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in hk.heavy_hitters(spark, small).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in hk.heavy_hitters(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_overlapping_windows_share_their_rows(spark, small):
    from pyspark.sql import functions as F

    from hotsketch.operators.hotkeys import HotKeyParams, sliding_windows
    from hotsketch.operators.shard_counts import shard_lists
    from hotsketch.operators.window_counts import by_stretch, window_summaries

    p, events = HotKeyParams(size_s=600, slide_s=200), hk.purchases(spark, small)
    rows = hk.keyed_rows(events, p, "category", hk.BATCH_ORDER, hk.key_lookup(events, "category", p)).persist()
    # Each row is in three windows, but moves again only where two stretches meet.
    assert by_stretch(rows, hk.BATCH_ORDER, 600_000_000, 200_000_000).count() < 1.3 * rows.count()
    copied = rows.withColumn("w", sliding_windows(F.col("event_time"), 600, 200)["start"])
    expected = {
        (r.w, r.shard): ({(c.row * p.width + c.col, c.n) for c in r.cells}, list(r.candidates))
        for r in shard_lists(copied, ["w", "shard"], "key", hk.BATCH_ORDER, p.shape, p.k).collect()
    }
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        found = window_summaries(rows, hk.BATCH_ORDER, p.shape, p.k, 600, 200).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
        rows.unpersist()
    assert len(found) == len(expected)
    assert {(r.window_start, r.shard): ({(i, n) for i, n in enumerate(r.counters) if n}, list(r.candidates)) for r in found} == expected


def _recall_by_hand(exact, listed, k):
    """Recall of each window from its exact counts and the estimates of its listed keys."""
    out = {}
    for window, counts in exact.items():
        least = sorted(counts.values(), reverse=True)[:k][-1]
        true = {key for key, n in counts.items() if n >= least}
        found = len(true & set(listed[window]))
        over = max(estimate - counts[key] for key, estimate in listed[window].items())
        out[window] = (len(true), found, found / len(true), over)
    return out


@pytest.mark.parametrize("k", [1, 2, 50])
def test_recall_of_odd_purchases(spark, tmp_path, k):
    # Made-up purchases: ties, repeated ids, two paths of one name, and rows without a name.
    paths = ["A|Toys", "B|Toys", "A|Pens", "A|USBCables", "", "|", None]
    start = dt.datetime(2026, 5, 4, tzinfo=UTC)
    rows = [(i // 2 % 40, start + dt.timedelta(seconds=i * i % 61), paths[(i * i + i // 3) % 7]) for i in range(120)]
    events = [(i, at, at + dt.timedelta(seconds=n), "P", "P", path) for n, (i, at, path) in enumerate(rows)]
    spark.createDataFrame(events, PURCHASE_SCHEMA).write.parquet(str(tmp_path / "purchase_events.parquet"))
    exact, listed = {}, {}
    for _, at, path in rows:
        for window in _windows(at, 10, 5) if path is not None else []:
            counts = exact.setdefault(window, {})
            counts[model.clean(path)] = counts.get(model.clean(path), 0) + 1
    for r in hk.heavy_hitters(spark, str(tmp_path)).collect():
        listed.setdefault(_as_us(r.window_start), {})[r.key] = r.estimate
    found = hk.heavy_hitter_recall(spark, str(tmp_path), k).collect()
    assert {_as_us(r.window_start): tuple(r)[2:] for r in found} == _recall_by_hand(exact, listed, k)
    assert len(found) == len(exact) and {r.window_end - r.window_start for r in found} == {dt.timedelta(seconds=10)}


def test_recall_counts_purchases_once(spark, small):
    plan = hk.heavy_hitter_recall(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "event_time" in line for line in plan.splitlines()) == 1
    # The number of windows grows with the time that the table covers.
    assert plan.count("BroadcastExchange") == 1

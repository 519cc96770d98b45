"""Log analysis examples and the weight scenarios."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hotsketch.functions.timefn import utc_day
from hotsketch.operators.sketch import SketchShape, key_buckets
from hotsketch.plans import catalog, logs, reports, sampling
from hotsketch.plans.logs import _capacity, _classified_latency_lines, _classified_metric_lines, _typed
from hotsketch.sources.tables import purchases

# Made-up throughput log lines for the test, with a repeated header and a bad line.
METRIC_LINES = [
    "Core_ID,Events,EPS,time",
    "0,100000,100000.00,1000",
    "0,200000,200000.00,1500",
    "0,FINISH,1600ms",
    "Core_ID,Events,EPS,time",
    "1,100000,50000.00,2000",
    "1,200000,125000.00,2800",
    "1,FINISH,3000ms",
    "",
    "1,2",
    "x,FINISH,12ms",
]


def _metric_rows(spark):
    rows = [("metrics-logs/a/metrics-2-cores.csv", i, line) for i, line in enumerate(METRIC_LINES)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_metrics_typing_and_capacity(spark):
    c = _classified_metric_lines(_metric_rows(spark))
    assert dict(c.groupBy("status").count().collect()) == {"header": 2, "ok": 7, "blank": 1, "wrong_field_count": 1}
    scan = c.where("status = 'ok'").drop("status", "line")
    typed = _typed(scan).where("_ok").drop("_ok")
    fin = typed.where(F.col("kind") == "finish").agg(F.avg("duration_ms") / 1000).collect()[0][0]
    assert fin == pytest.approx(2.3)
    cap = _capacity(typed.where(F.col("kind") == "sample")).collect()[0]
    assert (cap.mean_capacity, cap.peak_capacity, cap.spread_capacity) == (2375000, 4000000, 883883)


def test_latency_example(spark):
    # Made-up latency lines: four numbers, a blank line, padding and a non-number.
    lines = ["1", "2", "  3 ", "4\r", "", "n/a"]
    rows = [("latency-logs/r/latency-0.1.txt", i, v) for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    c = _classified_latency_lines(df)
    assert dict(c.groupBy("status").count().collect()) == {"ok": 4, "blank": 1, "not_a_number": 1}
    ok = c.where("status = 'ok'")
    out = ok.groupBy("rate").agg(F.avg("latency_ms").alias("m"), F.percentile("latency_ms", 0.99).alias("p")).collect()[0]
    assert out.rate == pytest.approx(10000.0)
    assert out.m == pytest.approx(2.5) and out.p == pytest.approx(3.97)


def test_latency_summary_matches_numpy(spark, medium):
    import numpy as np
    import pyarrow.parquet as pq

    got = {r.rate: r for r in logs.latency_summary(spark, medium).collect()}
    raw = pq.read_table(f"{medium}/latency_lines.parquet").to_pandas()
    raw["v"] = raw["line"].str.strip(" \t\r\n")
    raw = raw[raw["v"].str.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")]
    raw["rate"] = 1000.0 / raw["file_path"].str.extract(r"latency-([0-9.]+)\.txt$")[0].astype(float)
    for rate, grp in raw.groupby("rate"):
        vals = grp["v"].astype(float).to_numpy()
        assert got[rate].samples == len(vals)
        assert got[rate].mean_ms == pytest.approx(vals.mean())
        assert got[rate].p99_ms == pytest.approx(np.percentile(vals, 99))


@pytest.mark.parametrize("q", [0.0, 0.5, 0.99, 1.0])
def test_percentile_sorts_only_values_near_it(spark, q):
    rng = np.random.default_rng(12)
    # Made-up latencies: nearly all different, nearly all equal, and a single one.
    logs_of = {10.0: rng.lognormal(3, 2, 5000), 20.0: np.where(rng.random(3000) < 0.98, 5.0, rng.random(3000) * 9), 40.0: np.array([7.5])}
    rows = [(1000 / delay, delay, float(v)) for delay, values in logs_of.items() for v in values]
    found = logs.summarise_latencies(spark.createDataFrame(rows, "rate double, delay_ms double, latency_ms double"), q)
    assert " percentile(" not in found._jdf.queryExecution().toString()
    got = {r.delay_ms: (r.samples, r.mean_ms, r.p99_ms) for r in found.collect()}
    assert got == {d: (len(v), pytest.approx(v.mean()), pytest.approx(np.quantile(v, q))) for d, v in logs_of.items()}


def _domain(spark):
    cats = ["Printers", "Webcams", "Basic Cases", "USB Cables", "Micro SD"]
    return spark.createDataFrame([(c,) for c in cats], "category string")


SCENARIOS = {
    "uniform": ([], {"Printers": 0.2, "Webcams": 0.2, "Basic Cases": 0.2, "USB Cables": 0.2, "Micro SD": 0.2}),
    "skew": ([("Printers", 0.99), ("Webcams", 0.01)], {"Printers": 0.99, "Webcams": 0.01, "Basic Cases": 0, "USB Cables": 0, "Micro SD": 0}),
    "three": ([("Printers", 0.6), ("Webcams", 0.2), ("Basic Cases", 0.2)], {"Printers": 0.6, "Webcams": 0.2, "Basic Cases": 0.2, "USB Cables": 0, "Micro SD": 0}),
    "default": ([("Printers", 0.25), ("Webcams", 0.25)], {"Printers": 0.25, "Webcams": 0.25, "Basic Cases": 1 / 6, "USB Cables": 1 / 6, "Micro SD": 1 / 6}),
}


@pytest.mark.parametrize("name", sorted(SCENARIOS))
def test_weight_scenarios(spark, name):
    listed, expected = SCENARIOS[name]
    sets = spark.createDataFrame([(name, c, float(w)) for c, w in listed] or [("other", "Printers", 0.5)],
                                 "set_name string, category string, weight double")
    got = {r.category: r.weight for r in sampling.resolve_weights(sets, _domain(spark), name).collect()}
    assert got.keys() == expected.keys()
    for c, w in expected.items():
        assert got[c] == pytest.approx(w)
    ids = spark.range(20000).select(F.col("id").alias("event_id"))
    drawn = sampling.draw_categories(ids, sampling.resolve_weights(sets, _domain(spark), name), seed=3)
    counts = dict(drawn.groupBy("category").count().collect())
    n = 20000
    for c, w in expected.items():
        c_n = counts.get(c, 0)
        assert abs(c_n - n * w) <= 4 * (n * w * (1 - w)) ** 0.5 + 1
        if w == 0:
            assert c_n == 0
    again = sampling.draw_categories(ids, sampling.resolve_weights(sets, _domain(spark), name), seed=3)
    assert drawn.exceptAll(again).count() == 0


@pytest.mark.parametrize(
    "rows,reason",
    [
        ([("Printers", -0.1)], "negative_weight"),
        ([("Printers", 0.7), ("Webcams", 0.5)], "sum_above_one"),
        ([("printers", 0.1)], "unknown_category"),
        ([(c, 0.1) for c in ["Printers", "Webcams", "Basic Cases", "USB Cables", "Micro SD"]], "sum_below_one"),
    ],
)
def test_invalid_sets_are_rejected(spark, rows, reason):
    sets = spark.createDataFrame([("s", c, w) for c, w in rows], "set_name string, category string, weight double")
    with pytest.raises(sampling.WeightSetError, match=reason):
        sampling.resolve_weights(sets, _domain(spark), "s")


def test_products_follow_catalog_rows(spark):
    # Made-up catalog: P1 listed twice in Printers, so it should be drawn twice as often as P2.
    cat = spark.createDataFrame(
        [("P1", "one", "Printers"), ("P1", "one", "Printers"), ("P2", "two", "Printers"), ("P3", "three", "Webcams")],
        "product_id string, product_name string, category string",
    )
    drawn = spark.range(30000).select(F.col("id").alias("event_id"), F.lit("Printers").alias("category"))
    got = dict(sampling.draw_products(drawn, cat, seed=1).groupBy("product_id").count().collect())
    n, p = 30000, 2 / 3
    assert abs(got["P1"] - n * p) <= 4 * (n * p * (1 - p)) ** 0.5 + 1
    assert "P3" not in got


def test_scenarios_list_what_weighs_most(spark, medium, tmp_path):
    rejected = str(tmp_path / "rejected")
    found = reports.weight_scenarios(spark, medium, rejected=rejected).toPandas()
    checked = sampling.weight_sets_check(spark, medium).toPandas()
    assert set(found.set_name) == {*checked.set_name[checked.valid], "uniform"}
    assert dict(spark.read.parquet(rejected).collect()) == dict(checked.loc[~checked.valid, ["set_name", "reason"]].to_numpy())
    assert (found.weight > 0).all()
    shape = SketchShape(10, 5)
    events = catalog.first_deliveries(purchases(spark, medium))
    per_day = dict(events.groupBy(utc_day(F.col("event_time"))).count().collect())
    for name, of_set in found.groupby("set_name"):
        weights = sampling.weights_resolve(spark, medium, name)
        cells = key_buckets(weights.select(F.col("category").alias("key")), "key", shape).join(weights.withColumnRenamed("category", "key"), "key").toPandas()
        total = cells.groupby(["row", "col"]).weight.sum()
        least = cells.assign(total=[total[r, c] for r, c in zip(cells.row, cells.col)]).groupby("key").total.min()
        heavy = {r.category for r in weights.where("weight > 0.5").collect()}
        for day, listed in of_set.groupby("day"):
            n, m = per_day[day], listed.key.map(least)
            assert (abs(listed.estimate - n * m) <= 6 * np.sqrt(n * m * (1 - m).clip(lower=0)) + 6).all()
            ordered = listed.sort_values("rank")
            pairs = list(zip(ordered.estimate, ordered.key))
            assert pairs == sorted(pairs, reverse=True) and list(ordered["rank"]) == [*range(1, len(pairs) + 1)]
            assert n < 100 or heavy <= set(listed.key)

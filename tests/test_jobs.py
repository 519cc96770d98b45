"""Whole-table jobs: laws against brute-force versions and round trips."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hotsketch.plans import catalog, metrics
from hotsketch.sources import catalog as catalog_source
from tests import model


def test_dedup_keeps_first_delivery(spark, small):
    got = catalog.events_dedup(spark, small)
    raw = pq.read_table(f"{small}/purchase_events.parquet").to_pandas()
    first = raw.sort_values(["event_id", "ingest_time"]).drop_duplicates("event_id")
    assert got.count() == raw["event_id"].nunique()
    pairs = {r.event_id: r.n for r in got.select("event_id", F.unix_micros("ingest_time").alias("n")).collect()}
    for r in first.itertuples(index=False):
        assert pairs[r.event_id] == int(r.ingest_time.value // 1000)


def test_merge_deliveries_is_idempotent(spark, small, tmp_path):
    table = str(tmp_path / "dedup")
    ev = spark.read.parquet(f"{small}/purchase_events.parquet")
    first = catalog.merge_deliveries(spark, ev.where(F.col("event_id") % 2 == 0), table).count()
    second = catalog.merge_deliveries(spark, ev, table).count()
    third = catalog.merge_deliveries(spark, ev, table).count()
    assert first < second == third == ev.select("event_id").distinct().count()


def test_validation_partitions_the_input(spark, small):
    from hotsketch.sources.tables import catalog as raw_catalog, purchases

    ids = raw_catalog(spark, small).select("product_id").distinct()
    checked = catalog.validation_reason(purchases(spark, small), ids)
    assert checked.count() == purchases(spark, small).count()
    bad = catalog.events_validate(spark, small)
    assert bad.count() == checked.where(F.col("reason").isNotNull()).count()


def test_catalog_csv_round_trip(spark, small, tmp_path):
    raw = catalog.catalog_scan(spark, small)
    out = str(tmp_path / "catalog_csv")
    catalog_source.write_csv_export(
        spark.read.parquet(f"{small}/product_catalog.parquet").withColumnRenamed("category", "Category"), out
    )
    back = catalog_source.catalog_scan(spark, out, fmt="csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)


def test_catalog_scan_fails_on_missing_input(spark, tmp_path):
    import pytest

    with pytest.raises(catalog_source.MissingInputError):
        catalog_source.catalog_scan(spark, str(tmp_path / "absent.csv"))


def test_category_clean_matches_python_rule(spark, small):
    for r in catalog.category_clean(spark, small).collect():
        if r.raw_category.strip("|") == "" and r.raw_category:
            assert r.category == ""
        else:
            assert r.category == model.clean(r.raw_category)


def test_throughput_samples_against_loop(spark, small):
    got = sorted(tuple(r) for r in metrics.throughput_samples(spark, small, every=50).collect())
    raw = pq.read_table(f"{small}/purchase_events.parquet").to_pandas()
    raw["shard"] = [model.shard(int(e), 10) for e in raw["event_id"]]
    raw["ms"] = raw["ingest_time"].map(lambda t: t.value // 1_000_000)
    expected = []
    for shard, grp in raw.sort_values(["ingest_time", "event_id", "event_time"]).groupby("shard"):
        ms = grp["ms"].tolist()
        mark = ms[0]
        for n in range(50, len(ms) + 1, 50):
            t = ms[n - 1]
            if t - mark > 0:
                expected.append((shard, n, 50 * 1000.0 / (t - mark), t - ms[0]))
            mark = t
    assert len(got) == len(expected)
    for a, b in zip(got, sorted(expected)):
        assert a[:2] == b[:2] and abs(a[2] - b[2]) < 1e-9 and a[3] == b[3]


def test_catalog_scan_fails_on_missing_bound_column(spark, tmp_path):
    import pytest

    # Made-up export without a product_name column.
    path = tmp_path / "no_name.csv"
    path.write_text("product_id,Category\nP1,Office|Printers\n")
    with pytest.raises(catalog_source.MissingInputError, match="product_name"):
        catalog_source.catalog_scan(spark, str(path))


def test_catalog_scan_binds_category_header_in_any_case(spark, tmp_path):
    # Made-up export: quoted name with a doubled quote and a line break, extra column.
    path = tmp_path / "ok.csv"
    path.write_text('product_id,product_name,CATEGORY,price\nP2,"24"" plotter\nwide",Office|Printers,900\n')
    rows = catalog_source.catalog_scan(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [("P2", '24" plotter\nwide', "Office|Printers")]

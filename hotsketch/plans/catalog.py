"""Catalog cleaning and purchase data-quality jobs.

These jobs prepare the inputs of the sketch method: the cleaned category
names that become counting keys, the sampling domain, and checks that set
aside purchases which cannot be counted or joined to the catalog.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from hotsketch.functions.hashing import shard_of
from hotsketch.functions.text import clean_category, no_category
from hotsketch.functions.timefn import seconds_between, utc_day, utc_hour_start
from hotsketch.operators.tables import upsert_by_key
from hotsketch.session import work_dir
from hotsketch.sources import catalog as catalog_source
from hotsketch.sources.tables import PURCHASE_DDL, catalog, purchases, table_path


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product list's bound columns, raw and with every repeat."""
    return catalog_source.catalog_scan(spark, table_path(tables_dir, "product_catalog"))


def _cleaned_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_source.cleaned_catalog(catalog_scan(spark, tables_dir))


def catalog_load(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Scan, clean and write the catalog table; returns the written table."""
    out = out_path or os.path.join(work_dir(spark, "catalog"), "catalog.parquet")
    return catalog_source.catalog_load(spark, table_path(tables_dir, "product_catalog"), out)


def _raw_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        catalog(spark, tables_dir).select(F.col("category").alias("raw_category"))
        .unionByName(purchases(spark, tables_dir).select(F.col("category").alias("raw_category")))
        .where(F.col("raw_category").isNotNull())
        .distinct()
    )


def category_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw category path of catalog and purchases with its display name."""
    raw = _raw_categories(spark, tables_dir)
    return raw.select("raw_category", clean_category(F.col("raw_category")).alias("category"))


def catalog_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampling domain: each cleaned category with its rows and distinct products."""
    cat = _cleaned_catalog(spark, tables_dir).where(F.col("category").isNotNull() & (F.col("category") != ""))
    return cat.groupBy("category").agg(
        F.count(F.lit(1)).alias("group_size"), F.countDistinct("product_id").alias("distinct_products")
    )


def catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that the catalog files under two or more cleaned categories."""
    cat = _cleaned_catalog(spark, tables_dir)
    per_product = cat.groupBy("product_id").agg(
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return per_product.where(F.size("categories") >= 2).select("product_id", "categories", "n_rows")


def category_merge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned categories reached from several raw paths, with their purchase counts."""
    cleaned = category_clean(spark, tables_dir)
    merged = cleaned.groupBy("category").agg(
        F.array_sort(F.collect_list("raw_category")).alias("raw_paths")
    ).where(F.size("raw_paths") >= 2)
    bought = (
        purchases(spark, tables_dir)
        .select(clean_category(F.col("category")).alias("category"))
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return merged.join(bought, "category", "left").select(
        "category", "raw_paths", F.coalesce(F.col("purchases"), F.lit(0)).cast("long").alias("purchases")
    )


def _catalog_category_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(product_id, catalog_category)`` for products with exactly one
    distinct non-null cleaned category."""
    cat = _cleaned_catalog(spark, tables_dir).where(F.col("category").isNotNull())
    per = cat.groupBy("product_id").agg(
        F.min("category").alias("catalog_category"), F.max("category").alias("_hi")
    )
    return per.where(F.col("catalog_category") == F.col("_hi")).select("product_id", "catalog_category")


def purchases_with_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with its own cleaned category beside the catalog's."""
    ev = purchases(spark, tables_dir)
    joined = ev.join(_catalog_category_per_product(spark, tables_dir), "product_id", "left")
    event_category = clean_category(F.col("category"))
    return joined.select(
        "event_id",
        "ingest_time",
        "product_id",
        event_category.alias("event_category"),
        "catalog_category",
        F.when(
            event_category.isNotNull() & F.col("catalog_category").isNotNull(),
            event_category == F.col("catalog_category"),
        ).alias("agrees"),
    )


def validation_reason(ev: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Purchase rows with ``reason``: the first failing check, null when all pass.

    ``catalog_ids`` holds the distinct catalog ``product_id`` values.
    """
    known = catalog_ids.select("product_id", F.lit(True).alias("_known"))
    joined = ev.join(known, "product_id", "left")
    reason = (
        F.when(F.col("product_id").isNull(), F.lit("null_product"))
        .when(F.col("_known").isNull(), F.lit("unknown_product"))
        .when(no_category(F.col("category")), F.lit("no_category"))
    )
    return joined.withColumn("reason", reason).drop("_known")


def _catalog_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog(spark, tables_dir).select("product_id").where(F.col("product_id").isNotNull()).distinct()


REASONS = ("null_product", "unknown_product", "no_category")


def validate_and_write(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Write passing rows to ``out_dir/table=clean`` and failing rows with their
    reason to ``out_dir/table=quarantine``, in one pass over the purchases.

    Returns the number of rows for each reason and for ``passed``, and keeps them in
    ``out_dir/counts``."""
    counts = Observation("validation")
    reason = F.coalesce("reason", F.lit("passed"))
    checked = validation_reason(purchases(spark, tables_dir), _catalog_ids(spark, tables_dir)).observe(
        counts, *[F.count(F.when(reason == r, 1)).alias(r) for r in ("passed", *REASONS)]
    )
    table = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked.withColumn("table", table).write.partitionBy("table").parquet(f"{out_dir}/rows")
    spark.createDataFrame(list(counts.get.items()), "reason string, rows long").coalesce(1).write.json(f"{out_dir}/counts")
    return counts.get


def events_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchase rows that cannot be counted or joined, each with its reason, as the
    quarantine table holds them; the other rows go to the clean table."""
    out = out_dir or work_dir(spark, "validated")
    validate_and_write(spark, tables_dir, out)
    written = spark.read.schema(PURCHASE_DDL + ", reason string, table string").parquet(f"{out}/rows")
    return written.where(F.col("table") == "quarantine").select("event_id", "ingest_time", "product_id", "category", "reason")


PURCHASE_COLUMNS = ["event_id", "event_time", "ingest_time", "product_id", "product_name", "category"]


def first_deliveries(ev: DataFrame) -> DataFrame:
    """One row per ``event_id``: its earliest delivery.

    A ``min`` over a struct led by ``ingest_time`` is combined map-side, so
    repeats are dropped before the shuffle; copies equal in ``event_id`` and
    ``ingest_time`` are equal in every column, so the choice is unique.
    """
    rest = [c for c in PURCHASE_COLUMNS if c != "event_id"]
    first = ev.groupBy("event_id").agg(F.min(F.struct("ingest_time", *[c for c in rest if c != "ingest_time"])).alias("_r"))
    return first.select("event_id", *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*PURCHASE_COLUMNS)


def merge_deliveries(spark: SparkSession, new_rows: DataFrame, table: str, buckets: int = 16) -> DataFrame:
    """Merge purchase rows into the deduplicated table at ``table``, keyed by
    ``event_id``: an event already stored keeps its earliest delivery."""
    return upsert_by_key(
        spark, first_deliveries(new_rows), table, key=["event_id"], order=["ingest_time"], buckets=buckets
    )


def events_dedup(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Purchases with repeated deliveries removed, keeping the first delivery: the
    table keyed by ``event_id`` after all rows are merged in."""
    target = table or os.path.join(work_dir(spark, "deliveries"), "purchases")
    return merge_deliveries(spark, purchases(spark, tables_dir), target).select(*PURCHASE_COLUMNS)


def late_event_report(spark: SparkSession, tables_dir: str, late_after_s: float = 60.0) -> DataFrame:
    """Per UTC hour of event time: rows, rows later than ``late_after_s``,
    the largest delay and rows that arrived before they happened."""
    ev = purchases(spark, tables_dir)
    delay = seconds_between(F.col("ingest_time"), F.col("event_time"))
    return (
        ev.select(utc_hour_start(F.col("event_time")).alias("hour_start"), delay.alias("delay"))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("delay") > late_after_s, 1)).alias("late_rows"),
            F.max("delay").alias("max_delay_s"),
            F.count(F.when(F.col("delay") < 0, 1)).alias("negative_rows"),
        )
    )


def hourly_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact purchases per UTC hour and cleaned category, with the hour's share."""
    ev = purchases(spark, tables_dir)
    counts = (
        ev.select(utc_hour_start(F.col("event_time")).alias("hour_start"), clean_category(F.col("category")).alias("key"))
        .where(F.col("key").isNotNull())
        .groupBy("hour_start", "key")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    hour_total = F.sum("cnt").over(Window.partitionBy("hour_start"))
    return counts.select("hour_start", "key", "cnt", (F.col("cnt") / hour_total).alias("share"))


def shard_balance(spark: SparkSession, tables_dir: str, shards: int = 10) -> DataFrame:
    """Rows per UTC day and shard, with the share and ratio to an even split."""
    ev = purchases(spark, tables_dir)
    counts = (
        ev.select(utc_day(F.col("event_time")).alias("day"), shard_of(F.col("event_id"), shards).alias("shard"))
        .groupBy("day", "shard")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    day_total = F.sum("n_rows").over(Window.partitionBy("day"))
    return counts.select(
        "day", "shard", "n_rows",
        (F.col("n_rows") / day_total).alias("share"),
        (F.col("n_rows") / (day_total / F.lit(shards))).alias("ratio"),
    )


def shard_runtime(spark: SparkSession, tables_dir: str, shards: int = 10) -> DataFrame:
    """Per shard: rows handled and the stretch of processing time they span."""
    ev = purchases(spark, tables_dir)
    per = ev.groupBy(shard_of(F.col("event_id"), shards).alias("shard")).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("ingest_time").alias("first_ingest"),
        F.max("ingest_time").alias("last_ingest"),
    )
    elapsed = F.floor((F.unix_micros("last_ingest") - F.unix_micros("first_ingest")) / F.lit(1000)).cast("long")
    return per.withColumn("elapsed_ms", elapsed).select(
        "shard", "events", "first_ingest", "last_ingest", "elapsed_ms",
        F.when(F.col("elapsed_ms") > 0, F.col("events") * 1000.0 / F.col("elapsed_ms")).alias("eps"),
    )


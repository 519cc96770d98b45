"""Reports for the shop: daily sales per category, and how the sketch method fares
on purchases of a known mix."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotsketch.functions.hashing import shard_of
from hotsketch.functions.text import clean_category
from hotsketch.functions.timefn import day_start, utc_day
from hotsketch.operators.hotkeys import HotKeyParams, materialize, sharded_hot_keys, time_slice
from hotsketch.plans.catalog import first_deliveries
from hotsketch.plans.hot_keys import BATCH_ORDER, sized
from hotsketch.plans.sampling import BINS, catalog_domain, category_bins, check_sets, drawn_from, resolve_weights
from hotsketch.session import work_dir
from hotsketch.sources.tables import catalog, purchases, weight_sets


def price(text: Column) -> Column:
    """The number in a price text, without currency sign, thousands commas and white
    space; null if anything else remains."""
    digits = F.regexp_replace(text, r"[₹,\s]", "")
    return F.when(digits.rlike(r"^[0-9]+([.][0-9]+)?\z"), digits.cast("double"))


def product_prices(products: DataFrame) -> DataFrame:
    """``product_id`` and ``price`` of products whose catalog rows name one price."""
    named = products.select("product_id", price(F.col("discounted_price")).alias("price")).where("price is not null")
    per = named.groupBy("product_id").agg(F.min("price").alias("price"), F.max("price").alias("_most"))
    return per.where(F.col("price") == F.col("_most")).select("product_id", "price")


def daily_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per UTC day and cleaned category, each purchase counted
    once and priced from the catalog.

    ``priced`` counts purchases whose product has a price, and ``revenue`` adds these
    up.  ``rank`` orders a day's categories by purchases.  Purchases are counted per
    product first, so a best seller's rows don't meet in one task."""
    sold = (
        first_deliveries(purchases(spark, tables_dir))
        .groupBy(utc_day(F.col("event_time")).alias("day"), clean_category(F.col("category")).alias("category"), "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    priced = sold.join(product_prices(catalog(spark, tables_dir)), "product_id", "left")
    report = priced.groupBy("day", "category").agg(
        F.sum("n").alias("purchases"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("n")).otherwise(0)).alias("priced"),
        F.sum(F.col("n") * F.col("price")).alias("revenue"),
    )
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("purchases"), F.desc_nulls_last("category")))
    return report.withColumn("rank", place)


def weight_scenarios(spark: SparkSession, tables_dir: str, seed: int = 0, rejected: str | None = None) -> DataFrame:
    """The hot categories of every UTC day if purchases followed each weight set.

    Every purchase draws a category for each usable set and for ``uniform``, the set
    without weights.  A day is then ranked like one window of the heavy-hitter job, and
    each listed category is shown beside its weight.  Unusable sets are left out and
    written to the ``rejected`` table with their reason."""
    sets, domain = weight_sets(spark, tables_dir), catalog_domain(spark, tables_dir)
    # One row for each set that someone has typed in.
    checked = check_sets(sets, domain).collect()
    schema = "set_name string, reason string"
    refused = [(r["set_name"], r["reason"]) for r in checked if not r["valid"]]
    spark.createDataFrame(refused, schema).write.parquet(rejected or os.path.join(work_dir(spark, "scenarios"), "rejected"))
    usable = sorted({r["set_name"] for r in checked if r["valid"]} | ({"uniform"} - {r["set_name"] for r in checked}))

    def of_all(table) -> DataFrame:
        return reduce(DataFrame.unionByName, [table(name).withColumn("set_name", F.lit(name)) for name in usable])

    weights = materialize(of_all(lambda name: resolve_weights(sets, domain, name)), "scenario-weights")
    ranges = of_all(lambda name: category_bins(weights.where(F.col("set_name") == name), BINS))

    events = first_deliveries(purchases(spark, tables_dir)).select(*BATCH_ORDER, utc_day(F.col("event_time")).alias("day"))
    params = sized(events, "event_time", HotKeyParams(size_s=86_400, slide_s=86_400))
    rows = drawn_from(events, ranges, seed).select(
        "set_name", "day", F.col("category").alias("key"), *BATCH_ORDER,
        shard_of(F.col("event_id"), params.shards).alias("shard"),
        time_slice(F.col("event_time"), day_start(F.col("day")), params.size_s, params.slices).alias("slice"),
    )
    ranked = sharded_hot_keys(rows, ["set_name", "day"], "key", list(BATCH_ORDER), params, slice_col="slice").ranked
    named = weights.select("set_name", F.col("category").alias("key"), "weight")
    return ranked.join(named, ["set_name", "key"]).select("set_name", "day", "rank", "key", "estimate", "weight")

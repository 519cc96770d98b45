"""Weighted resampling of the catalog: a stand-in purchase stream.

A weight set names some categories with absolute probabilities; every other
category of the catalog shares what is left equally.  Each purchase id then
draws a category by those weights and a catalog row of that category
uniformly, so a product listed twice in a category is drawn twice as often.

Draws come from md5 of a tag, the seed and the event id, so they do not
depend on partitioning and repeat exactly after a retry.  The category draw
is a range lookup ``lo <= u < hi``; to keep it an equi-join, [0, 1) is cut
into ``bins`` equal bins and each bin lists the few categories overlapping it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotsketch.functions.hashing import md5_uniform
from hotsketch.functions.text import clean_category
from hotsketch.session import work_dir
from hotsketch.sources import catalog as catalog_source
from hotsketch.sources.tables import purchases, table_path, weight_sets

TOLERANCE = 1e-9
# Domains above this many categories are joined by shuffle, not broadcast.
BROADCAST_LIMIT = 200_000
# Equal parts of [0, 1) by which draws meet the ranges of categories.
BINS = 4096


class WeightSetError(ValueError):
    """A weight set that cannot be used, with the reason."""


def catalog_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = catalog_source.cleaned_catalog(
        catalog_source.catalog_scan(spark, table_path(tables_dir, "product_catalog"))
    )
    return cat.select("category").where(F.col("category").isNotNull() & (F.col("category") != "")).distinct()


def check_sets(sets: DataFrame, domain: DataFrame) -> DataFrame:
    """One row per set name: ``listed, total, valid, reason``; the reason is the
    first failing check of negative weight, unknown category, sum above one,
    or (every category listed and) sum below one."""
    known = domain.select("category", F.lit(True).alias("_known"))
    n_domain = domain.count()
    per = sets.join(known, "category", "left").groupBy("set_name").agg(
        F.count(F.lit(1)).alias("listed"),
        F.sum("weight").alias("total"),
        F.count(F.when(F.col("weight") < 0, 1)).alias("_neg"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("_unknown"),
        F.countDistinct(F.when(F.col("_known"), F.col("category"))).alias("_covered"),
    )
    reason = (
        F.when(F.col("_neg") > 0, F.lit("negative_weight"))
        .when(F.col("_unknown") > 0, F.lit("unknown_category"))
        .when(F.col("total") > 1 + TOLERANCE, F.lit("sum_above_one"))
        .when((F.col("_covered") == F.lit(n_domain)) & (F.col("total") < 1 - TOLERANCE), F.lit("sum_below_one"))
    )
    return per.select(
        "set_name", "listed", F.col("total").cast("double"), reason.isNull().alias("valid"), reason.alias("reason")
    )


def weight_sets_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored weight set checked against the catalog's categories."""
    return check_sets(weight_sets(spark, tables_dir), catalog_domain(spark, tables_dir))


def resolve_weights(sets: DataFrame, domain: DataFrame, set_name: str) -> DataFrame:
    """``(category, weight, is_explicit)`` over the whole domain, or raise
    ``WeightSetError`` when the set is unusable."""
    chosen = sets.where(F.col("set_name") == set_name).select("category", "weight")
    checked = check_sets(chosen.withColumn("set_name", F.lit(set_name)), domain).collect()
    if checked and not checked[0]["valid"]:
        raise WeightSetError(f"weight set {set_name!r} is invalid: {checked[0]['reason']}")
    total = float(checked[0]["total"]) if checked else 0.0
    listed = int(checked[0]["listed"]) if checked else 0
    n_domain = domain.count()
    n_rest = n_domain - listed
    share = (1.0 - total) / n_rest if n_rest > 0 else 0.0
    return domain.join(chosen, "category", "left").select(
        "category",
        F.coalesce(F.col("weight"), F.lit(share)).cast("double").alias("weight"),
        F.col("weight").isNotNull().alias("is_explicit"),
    )


def weights_resolve(spark: SparkSession, tables_dir: str, set_name: str = "default") -> DataFrame:
    """A named weight set resolved against the catalog's categories."""
    return resolve_weights(weight_sets(spark, tables_dir), catalog_domain(spark, tables_dir), set_name)


def category_bins(weights: DataFrame, bins: int) -> DataFrame:
    """``(bin, category, lo, hi)``: cumulative ranges of positive weights, each
    listed under every bin of [0, 1) it overlaps.  Each range starts where
    the previous one ends and the last ends at 1, so they tile [0, 1)."""
    order = Window.partitionBy(F.lit(0)).orderBy("category")
    ranged = (
        weights.where(F.col("weight") > 0)
        .withColumn("hi", F.sum("weight").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("lo", F.coalesce(F.lag("hi").over(order), F.lit(0.0)))
        .withColumn("_last", F.row_number().over(order.orderBy(F.col("category").desc())) == 1)
        .withColumn("hi", F.when(F.col("_last"), F.lit(1.0)).otherwise(F.col("hi")))
    )
    first_bin = F.floor(F.col("lo") * bins).cast("int")
    last_bin = F.least(F.floor(F.col("hi") * bins).cast("int"), F.lit(bins - 1))
    return ranged.select(
        F.explode(F.sequence(first_bin, last_bin)).alias("bin"), "category", "lo", "hi"
    )


def drawn_from(events: DataFrame, ranges: DataFrame, seed: int, bins: int = BINS) -> DataFrame:
    """``events`` with the columns of each range that holds their draw.  A draw
    follows from the seed and ``event_id`` alone."""
    u = md5_uniform(f"category:{seed}:", F.col("event_id")) / F.lit(float(1 << 32))
    draws = events.withColumn("u", u).withColumn("bin", F.floor(F.col("u") * bins).cast("int"))
    return draws.join(ranges, "bin").where((F.col("u") >= F.col("lo")) & (F.col("u") < F.col("hi"))).drop("bin", "u", "lo", "hi")


def draw_categories(ids: DataFrame, weights: DataFrame, seed: int, bins: int = BINS) -> DataFrame:
    """``(event_id, category)``: one weighted category draw per distinct id."""
    table = category_bins(weights, bins)
    if weights.count() <= BROADCAST_LIMIT:
        table = F.broadcast(table)
    return drawn_from(ids.select("event_id").distinct(), table, seed, bins).select("event_id", "category")


def sample_categories(
    spark: SparkSession, tables_dir: str, set_name: str = "default", seed: int = 0
) -> DataFrame:
    """One category per distinct purchase id, drawn by the resolved weight set."""
    weights = weights_resolve(spark, tables_dir, set_name)
    return draw_categories(purchases(spark, tables_dir), weights, seed)


def indexed_catalog(cleaned: DataFrame) -> DataFrame:
    """Catalog rows with a usable category, numbered ``slot`` 0.. within their
    category, and the category's ``group_size``."""
    usable = cleaned.where(F.col("category").isNotNull() & (F.col("category") != ""))
    by_cat = Window.partitionBy("category").orderBy("product_id", "product_name")
    return usable.select(
        "category", "product_id", "product_name",
        (F.row_number().over(by_cat) - 1).alias("slot"),
        F.count(F.lit(1)).over(Window.partitionBy("category")).alias("group_size"),
    )


def draw_products(drawn: DataFrame, cleaned: DataFrame, seed: int) -> DataFrame:
    """For each ``(event_id, category)``, a uniformly drawn catalog row of that
    category (repeated rows weigh more)."""
    index = indexed_catalog(cleaned)
    sizes = index.select("category", "group_size").distinct()
    v = md5_uniform(f"product:{seed}:", F.col("event_id"))
    with_slot = drawn.join(sizes, "category").withColumn("slot", F.pmod(v, F.col("group_size")))
    return with_slot.join(index.drop("group_size"), ["category", "slot"]).select(
        "event_id", "category", "product_id", "product_name"
    )


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_source.cleaned_catalog(
        catalog_source.catalog_scan(spark, table_path(tables_dir, "product_catalog"))
    )


def sample_products(spark: SparkSession, tables_dir: str, set_name: str = "default", seed: int = 0) -> DataFrame:
    """A catalog row for every drawn category."""
    drawn = sample_categories(spark, tables_dir, set_name, seed)
    return draw_products(drawn, _cleaned(spark, tables_dir), seed)


def sample_mix_check(spark: SparkSession, tables_dir: str, set_name: str = "default") -> DataFrame:
    """Observed category mix of the purchases against a resolved weight set."""
    weights = weights_resolve(spark, tables_dir, set_name)
    seen = (
        purchases(spark, tables_dir)
        .select(clean_category(F.col("category")).alias("category"))
        .where(F.col("category").isNotNull() & (F.col("category") != ""))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("observed"))
    )
    both = weights.join(seen, "category", "full")
    rows = both.select(
        F.when(F.col("weight").isNotNull(), F.col("category")).alias("category"),
        F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight"),
        F.coalesce(F.col("observed"), F.lit(0)).alias("observed"),
    ).groupBy("category", "weight").agg(F.sum("observed").cast("long").alias("observed"))
    n = F.sum("observed").over(Window.partitionBy(F.lit(0)))
    expected_sd = F.sqrt(n * F.col("weight") * (1 - F.col("weight")))
    return rows.select(
        "category", "weight", "observed",
        (F.col("observed") / n).alias("share"),
        F.when((F.col("weight") > 0) & (F.col("weight") < 1), (F.col("observed") - n * F.col("weight")) / expected_sd).alias("z"),
    )


def draw_purchases(
    spark: SparkSession,
    tables_dir: str,
    set_name: str = "default",
    seed: int = 0,
    max_events: int | None = None,
) -> DataFrame:
    """A stand-in purchase stream: every distinct purchase id, at its earliest
    times, with a category drawn from the weight set and a product of it.

    ``max_events`` keeps only the first events by ``(ingest_time, event_id)``.
    """
    weights = weights_resolve(spark, tables_dir, set_name)
    ev = purchases(spark, tables_dir)
    ids = ev.groupBy("event_id").agg(F.min("event_time").alias("event_time"), F.min("ingest_time").alias("ingest_time"))
    if max_events is not None:
        ids = ids.orderBy("ingest_time", "event_id").limit(max_events)
    drawn = draw_categories(ids, weights, seed)
    products = draw_products(drawn, _cleaned(spark, tables_dir), seed)
    return products.join(ids, "event_id").select(
        "event_id", "event_time", "ingest_time", "product_id", "product_name", "category"
    )


def write_for_replay(generated: DataFrame, out_path: str, files: int = 8) -> str:
    """Write generated purchases as files covering successive ``ingest_time``
    ranges, each sorted, for a file stream to replay in time order."""
    (
        generated.repartitionByRange(files, "ingest_time", "event_id")
        .sortWithinPartitions("ingest_time", "event_id")
        .write.mode("overwrite")
        .parquet(out_path)
    )
    return out_path


def purchase_generation(
    spark: SparkSession, tables_dir: str, set_name: str = "default", seed: int = 0, max_events: int | None = None, out: str | None = None
) -> DataFrame:
    """Stand-in purchases (see ``draw_purchases``) as files in order of time, from
    which a stream can replay them.  An invalid set raises before anything is written."""
    drawn = draw_purchases(spark, tables_dir, set_name, seed, max_events)
    target = write_for_replay(drawn, out or os.path.join(work_dir(spark, "generated"), "purchases"))
    return spark.read.schema(drawn.schema).parquet(target)

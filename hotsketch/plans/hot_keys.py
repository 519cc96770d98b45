"""Batch jobs of the heavy-hitter method over the purchase table.

Every job takes the Spark session and the folder holding the tables, plus
keyword parameters whose defaults are those of the final job: cleaned
category as key, event-time windows of 10 s sliding by 5 s, 10 shards, a
sketch of depth 5 and width 10, and 2 local candidates per shard.  Rows are
ordered by ``(event_time, event_id, ingest_time)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotsketch.functions.hashing import bucket_array, shard_of
from hotsketch.functions.text import clean_category, department
from hotsketch.functions.timefn import day_start, utc_day
from hotsketch.operators.hotkeys import (
    HotKeyParams,
    HotKeyResult,
    alert_message,
    interval,
    raw_key_table,
    shard_candidates,
    sharded_hot_keys,
    sliding_windows,
    time_slice,
    top_k,
    window_candidates,
    window_hot_keys,
)
from hotsketch.operators.window_counts import window_summaries
from hotsketch.sources.tables import purchases

BATCH_ORDER = ("event_time", "event_id", "ingest_time")
WINDOW = ["window_start", "window_end"]


def key_expr(key: str) -> Column:
    """The counting key: ``category`` means the cleaned category, any other
    name is that column as text."""
    if key == "category":
        return clean_category(F.col("category"))
    return F.col(key).cast("string")


def key_lookup(events: DataFrame, key: str, params: HotKeyParams) -> tuple[DataFrame, bool]:
    """``(raw, key, cols)`` over the distinct raw values of the key column."""
    return raw_key_table(events, key, _key_function(key), params.shape)


def _key_function(key: str):
    if key == "category":
        return clean_category
    return lambda c: c.cast("string")


def keyed_rows(
    events: DataFrame, params: HotKeyParams, key: str, order: Sequence[str], lookup: tuple[DataFrame, bool]
) -> DataFrame:
    """Rows with a non-null key: ``shard``, ``key`` and the order columns."""
    base = events.select(F.col(key).alias("_raw"), *order, shard_of(F.col("event_id"), params.shards).alias("shard"))
    return with_keys(base, key, lookup).select("shard", "key", *order)


def with_keys(rows: DataFrame, key: str, lookup: tuple[DataFrame, bool]) -> DataFrame:
    """``rows`` with the ``key`` of their ``_raw`` value; rows without a key are dropped."""
    table, small = lookup
    if small:
        return rows.join(F.broadcast(table.select(F.col(key).alias("_raw"), "key")), "_raw")
    return rows.withColumn("key", _key_function(key)(F.col("_raw"))).where(F.col("key").isNotNull())


def windowed_rows(
    events: DataFrame,
    params: HotKeyParams,
    key: str = "category",
    time_col: str = "event_time",
    order: Sequence[str] = BATCH_ORDER,
    lookup: tuple[DataFrame, bool] | None = None,
) -> DataFrame:
    """Rows with a non-null key, one per sliding window holding ``time_col``:
    ``window_start, window_end, shard, key, cols, slice`` and the order columns.

    The key and its sketch columns come from a join with the table of
    distinct raw values (broadcast when small), so cleaning and hashing do
    not run per row."""
    table, small = lookup if lookup is not None else key_lookup(events, key, params)
    extra = [c for c in order if c != time_col]
    base = events.select(F.col(key).alias("_raw"), F.col(time_col).alias("_t"), *extra,
                         shard_of(F.col("event_id"), params.shards).alias("shard"))
    if small:
        keyed = base.join(F.broadcast(table.withColumnRenamed(key, "_raw")), "_raw")
    else:
        fn = _key_function(key)
        keyed = base.withColumn("key", fn(F.col("_raw"))).where(F.col("key").isNotNull()).withColumn(
            "cols", bucket_array(F.col("key"), params.width, params.depth)
        )
    with_w = keyed.select("*", sliding_windows(F.col("_t"), params.size_s, params.slide_s).alias("_w"))
    return with_w.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "shard",
        "key",
        "cols",
        F.col("_t").alias(time_col),
        *extra,
        time_slice(F.col("_t"), F.col("_w.start"), params.size_s, params.slices).alias("slice"),
    )


def run_windows(
    spark: SparkSession,
    tables_dir: str,
    params: HotKeyParams,
    key: str = "category",
    time_col: str = "event_time",
    order: Sequence[str] = BATCH_ORDER,
    lookup: tuple[DataFrame, bool] | None = None,
) -> HotKeyResult:
    events = purchases(spark, tables_dir)
    params = sized(events, time_col, params)
    lookup = lookup or key_lookup(events, key, params)
    if params.slices == 1:
        return window_hot_keys(keyed_rows(events, params, key, order, lookup), order, params)
    rows = windowed_rows(events, params, key, time_col, order, lookup)
    keys = (lookup[0].select("key", "cols").dropDuplicates(["key"]), lookup[1])
    return sharded_hot_keys(
        rows, WINDOW, "key", list(order), params, slice_col="slice", table=keys
    )


def sized(events: DataFrame, time_col: str, params: HotKeyParams) -> HotKeyParams:
    """Choose the number of time slices from the row count and time span
    (one aggregate over a single column) unless it was given."""
    if params.splits is not None:
        return params
    stats = events.agg(
        F.count(F.lit(1)).alias("n"), F.min(time_col).alias("lo"), F.max(time_col).alias("hi")
    ).collect()[0]
    if not stats["n"]:
        return params.sized_for(0, 1.0)
    return params.sized_for(int(stats["n"]), (stats["hi"] - stats["lo"]).total_seconds())


def _params(**kw) -> HotKeyParams:
    return HotKeyParams(**kw)


def shard_assign(spark: SparkSession, tables_dir: str, shards: int = 10) -> DataFrame:
    """Every purchase row with its shard: uniform, repeatable and independent of the key."""
    ev = purchases(spark, tables_dir)
    return ev.select("event_id", "ingest_time", shard_of(F.col("event_id"), shards).alias("shard"))


def sliding_windows_job(spark: SparkSession, tables_dir: str, size_s: float = 10, slide_s: float = 5) -> DataFrame:
    """Every purchase row once per sliding event-time window that holds it."""
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    ev = purchases(spark, tables_dir).select("event_id", "ingest_time", "event_time")
    w = sliding_windows(F.col("event_time"), size_s, slide_s)
    return ev.select("*", w.alias("_w")).select(
        "event_id", "ingest_time", "event_time",
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
    )


def local_candidates(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Each window and shard's k best keys by running sketch estimate."""
    return run_windows(spark, tables_dir, _params(**kw)).local


def candidate_union(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Distinct candidate keys of all shards per window, with how many shards kept each."""
    return run_windows(spark, tables_dir, _params(**kw)).pooled


def heavy_hitters(
    spark: SparkSession,
    tables_dir: str,
    key: str = "category",
    time_col: str = "event_time",
    **kw,
) -> DataFrame:
    """The final job in batch form: pooled candidates of each window ranked by
    their estimate on the window's merged sketch (not cut to k)."""
    order = BATCH_ORDER if time_col == "event_time" else (time_col, "event_id")
    return run_windows(spark, tables_dir, _params(**kw), key, time_col, order).ranked


def top_key_alert(
    spark: SparkSession,
    tables_dir: str,
    width: int = 100,
    depth: int = 1,
    shards: int = 16,
    k: int = 5,
    **kw,
) -> DataFrame:
    """The prototype's answer: per window, the pooled candidate with the
    highest merged single-row count (ties to the larger key), with alert text."""
    params = _params(width=width, depth=depth, shards=shards, k=k, **kw)
    ranked = run_windows(spark, tables_dir, params).ranked
    return ranked.where(F.col("rank") == 1).select(
        *WINDOW, "key", "estimate", alert_message(F.col("key"), F.col("estimate")).alias("message")
    )


def window_lists(ranked: DataFrame) -> DataFrame:
    """One row per window with its ranked ``(estimate, key)`` pairs."""
    return ranked.groupBy(*WINDOW).agg(
        F.sort_array(F.collect_list(F.struct("estimate", "key")), asc=False).alias("hot_keys")
    )


def hot_products(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Best-selling product codes per hourly window sliding by 30 minutes."""
    defaults = dict(width=272, depth=5, shards=10, k=2, size_s=3600, slide_s=1800)
    defaults.update(kw)
    return run_windows(spark, tables_dir, _params(**defaults), key="product_id").ranked


def hot_categories_by_department(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Per department (first level of the raw path) and UTC day, the hot categories."""
    ev = purchases(spark, tables_dir).where(F.col("category").isNotNull() & (F.col("category") != ""))
    params = sized(ev, "event_time", _params(**{"size_s": 86400, "slide_s": 86400, **kw}))
    table, small = key_lookup(ev, "category", params)
    base = ev.select("category", *BATCH_ORDER, shard_of(F.col("event_id"), params.shards).alias("shard"))
    if small:
        keyed = base.join(F.broadcast(table), "category")
    else:
        keyed = base.withColumn("key", clean_category(F.col("category"))).where(F.col("key").isNotNull())
    rows = keyed.select(
        department(F.col("category")).alias("department"),
        utc_day(F.col("event_time")).alias("day"),
        "shard", "key", *BATCH_ORDER, *(["cols"] if small else []),
    )
    rows = rows.withColumn(
        "slice", time_slice(F.col("event_time"), day_start(F.col("day")), 86400, params.slices)
    )
    keys = (table.select("key", "cols").dropDuplicates(["key"]), small)
    res = sharded_hot_keys(
        rows, ["department", "day"], "key", list(BATCH_ORDER), params,
        slice_col="slice" if params.slices > 1 else None, table=keys,
    )
    return res.ranked


def exact_window_counts(
    spark: SparkSession, tables_dir: str, size_s: float = 10, slide_s: float = 5, key: str = "category",
    time_col: str = "event_time", lookup: tuple[DataFrame, bool] | None = None,
) -> DataFrame:
    """Exact rows per window and key: ``window_start, window_end, key, cnt``.

    With the ``lookup`` of ``key_lookup``, rows are counted by key at once.  Without it
    they are counted per raw value first, so the key function runs once per (window,
    raw value) rather than per row.  A window's end follows from its start and is not
    moved with the counts."""
    ev = purchases(spark, tables_dir)
    rows = ev.select(F.col(key).alias("_raw"), time_col).where(F.col("_raw").isNotNull())
    window = sliding_windows(F.col(time_col), size_s, slide_s)["start"].alias("window_start")
    if lookup is not None:
        counts = with_keys(rows, key, lookup).select("key", window).groupBy("window_start", "key").agg(F.count(F.lit(1)).alias("cnt"))
    else:
        per_raw = rows.select("_raw", window).groupBy("window_start", "_raw").agg(F.count(F.lit(1)).alias("n"))
        keyed = per_raw.select("window_start", _key_function(key)(F.col("_raw")).alias("key"), "n").where(F.col("key").isNotNull())
        counts = keyed.groupBy("window_start", "key").agg(F.sum("n").cast("long").alias("cnt"))
    return counts.select("window_start", window_end(size_s), "key", "cnt")


def window_end(size_s: float) -> Column:
    """The end of a window of ``size_s`` seconds from its ``window_start``."""
    return (F.col("window_start") + F.expr(f"INTERVAL {interval(size_s)}")).alias("window_end")


def exact_window_top_categories(
    spark: SparkSession, tables_dir: str, k: int = 3, size_s: float = 10, slide_s: float = 5
) -> DataFrame:
    """The true k most frequent categories of each window (ties to the larger key)."""
    counts = exact_window_counts(spark, tables_dir, size_s, slide_s)
    return top_k(counts, WINDOW, k, score="cnt").select(*WINDOW, "rank", "key", "cnt")


def heavy_hitter_recall(spark: SparkSession, tables_dir: str, k: int = 2, **kw) -> DataFrame:
    """Per window: how many of the true top keys (ties included) the method
    lists, and its largest overcount among listed keys."""
    params = _params(**kw)
    lookup = key_lookup(purchases(spark, tables_dir), "category", params)
    ranked = run_windows(spark, tables_dir, params, lookup=lookup).ranked.select("window_start", "key", "estimate")
    exact = exact_window_counts(spark, tables_dir, params.size_s, params.slide_s, lookup=lookup).select("window_start", "key", "cnt")
    both = exact.join(ranked, ["window_start", "key"], "full")
    # A count has fewer than k higher ones exactly if it reaches the k-th highest.
    place = F.rank().over(Window.partitionBy("window_start").orderBy(F.col("cnt").desc()))
    true = F.col("cnt").isNotNull() & (F.col("_place") <= k)
    out = both.select("window_start", "cnt", "estimate", place.alias("_place")).groupBy("window_start").agg(
        F.count(F.when(true, 1)).cast("int").alias("true_keys"),
        F.count(F.when(true & F.col("estimate").isNotNull(), 1)).cast("int").alias("found"),
        F.max(F.col("estimate") - F.coalesce(F.col("cnt"), F.lit(0))).cast("long").alias("max_over"),
    )
    return out.select(
        "window_start", window_end(params.size_s), "true_keys", "found",
        (F.col("found") / F.col("true_keys")).cast("double").alias("recall"), "max_over",
    )


def top_category_history(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Per category over the final job's results: windows listing it, windows
    where it ranked first, its highest estimate and first window."""
    ranked = run_windows(spark, tables_dir, _params(**kw)).ranked
    return ranked.groupBy("key").agg(
        F.count(F.lit(1)).alias("windows_listed"),
        F.count(F.when(F.col("rank") == 1, 1)).alias("windows_first"),
        F.max("estimate").cast("long").alias("max_estimate"),
        F.min("window_start").alias("first_seen"),
    )


def candidate_k_tuning(spark: SparkSession, tables_dir: str, max_k: int = 10, **kw) -> DataFrame:
    """Smallest k whose ranked lists hold every window's true top category.

    The running estimates do not depend on k, so they are computed once: a
    window's list at k holds a key exactly when some shard ranks it within
    its first k.  ``missed`` at k counts windows whose true top key has best
    shard rank above k.
    """
    events = purchases(spark, tables_dir)
    params = sized(events, "event_time", _params(k=max_k, **kw))
    if params.slices == 1:
        rows = keyed_rows(events, params, "category", BATCH_ORDER, key_lookup(events, "category", params))
        shard_rank = window_candidates(window_summaries(rows, BATCH_ORDER, params.shape, params.k, params.size_s, params.slide_s))
    else:
        rows = windowed_rows(events, params)
        shard_rank, _ = shard_candidates(rows, [*WINDOW, "shard"], "key", list(BATCH_ORDER), params, "slice")
    best_rank = shard_rank.groupBy(*WINDOW, "key").agg(F.min("rank").alias("_r"))
    exact = exact_window_counts(spark, tables_dir, params.size_s, params.slide_s)
    truth = top_k(exact, WINDOW, 1, score="cnt").select(*WINDOW, "key")
    per_window = truth.join(best_rank, [*WINDOW, "key"], "left").select(F.coalesce("_r", F.lit(max_k + 1)).alias("_r"))
    # At most max_k + 1 distinct ranks: the histogram and everything after it are tiny.
    hist = per_window.groupBy(F.col("_r").cast("int").alias("k")).agg(F.count(F.lit(1)).alias("_n"))
    ks = spark.range(1, max_k + 2).select(F.col("id").cast("int").alias("k"))
    later = Window.orderBy("k").rowsBetween(1, Window.unboundedFollowing)
    table = ks.join(hist, "k", "left").select(
        "k", F.coalesce(F.sum("_n").over(later), F.lit(0)).cast("long").alias("missed")
    ).where(F.col("k") <= max_k)
    first_ok = F.min(F.when(F.col("missed") == 0, F.col("k"))).over(Window.partitionBy(F.lit(0)))
    return (
        table.withColumn("_first", first_ok)
        .where(F.col("_first").isNull() | (F.col("k") <= F.col("_first")))
        .select("k", "missed", F.coalesce(F.col("k") == F.col("_first"), F.lit(False)).alias("chosen"))
    )

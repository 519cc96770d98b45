"""Sharded heavy hitters: local candidate lists, a merged sketch, a ranking.

Rows are spread over logical shards by a hash of their id.  Within each group
(for example a sliding window) and shard, rows update a sketch in a fixed
order, and the shard keeps the ``k`` distinct keys with the highest
``(estimate just after the key's last arrival, key)``.  The pooled candidates
of all shards are then re-estimated on the group's merged sketch and ranked.

Keeping the best k by that rule needs no sequential loop.  A counter only
grows, so a key's estimate is highest at its last arrival; and the set a
bounded "evict the smallest" list ends with is exactly the top k by that
last-arrival estimate.  The running counter values come from one window
function over ``(group, shard, sketch row, column)`` ordered by time.

Each (group, shard) is normally counted in one pass over its sorted rows, with
bounded memory (``shard_lists``).  To keep a long, very busy group from
landing in a single task, it can be cut
into time slices: a slice's rows are numbered on their own, and the counts
of earlier slices of the same cell (a small aggregate) are added on.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotsketch.functions.hashing import bucket_array
from hotsketch.operators.shard_counts import shard_lists
from hotsketch.operators.sketch import Sketch, SketchShape, key_columns
from hotsketch.operators.window_counts import merge_shards, ranking, window_summaries
from hotsketch.session import ensure_checkpoint_dir, work_dir


SLICE_SECONDS = 600
# Target rows per (window, shard, slice) when slices are sized from the data.
ROWS_PER_SLICE = 8_000_000


@dataclass(frozen=True)
class HotKeyParams:
    """Shape of the sharded heavy-hitter method.

    ``size_s``/``slide_s`` are the sliding window in seconds; ``splits`` is the
    number of time slices per window used to parallelise running counts.
    Jobs leave it unset and size it from the input (``sized_for``); unsized,
    windows are cut into ten-minute slices.
    """

    width: int = 10
    depth: int = 5
    shards: int = 10
    k: int = 2
    size_s: float = 10
    slide_s: float = 5
    splits: int | None = None

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError("k must be at least 1")
        if self.shards < 1:
            raise ValueError("shards must be at least 1")
        if self.splits is not None and self.splits < 1:
            raise ValueError("splits must be at least 1")

    @property
    def slices(self) -> int:
        return self.splits if self.splits is not None else max(1, math.ceil(self.size_s / SLICE_SECONDS))

    def sized_for(self, rows: int, span_s: float) -> HotKeyParams:
        """These parameters with ``splits`` chosen from the data when unset:
        enough slices that an average (window, shard) slice holds at most
        ``ROWS_PER_SLICE`` rows (``rows`` spread over ``span_s`` seconds)."""
        if self.splits is not None:
            return self
        per_group = rows * min(1.0, self.size_s / max(span_s, 1.0)) / self.shards
        wanted = max(1, math.ceil(per_group / ROWS_PER_SLICE))
        return dataclasses.replace(self, splits=min(wanted, max(1, math.ceil(self.size_s))))

    @property
    def shape(self) -> SketchShape:
        return SketchShape(self.width, self.depth)


def interval(seconds: float) -> str:
    return f"{int(round(seconds * 1_000_000))} microseconds"


def sliding_windows(ts: Column, size_s: float, slide_s: float) -> Column:
    """Epoch-aligned half-open windows ``[start, start + size)`` holding ``ts``,
    one per ``slide``; a row falls in ``size / slide`` of them."""
    if size_s <= 0 or slide_s <= 0:
        raise ValueError("window size and slide must be positive")
    return F.window(ts, interval(size_s), interval(slide_s))


def time_slice(ts: Column, start: Column, length_s: float, splits: int) -> Column:
    """Which of ``splits`` equal slices of ``[start, start + length)`` holds ``ts``."""
    length_us = int(round(length_s * 1_000_000))
    offset = F.unix_micros(ts) - F.unix_micros(start)
    return F.least(F.floor(offset * F.lit(splits) / F.lit(length_us)), F.lit(splits - 1)).cast("int")


# Key tables up to this many keys are broadcast; above it each row hashes
# its own key (no join), which costs more CPU but never ships a big table.
BROADCAST_KEYS = 1_000_000


def raw_key_table(
    df: DataFrame, raw: str, key_of, shape: SketchShape
) -> tuple[DataFrame, bool]:
    """``(raw, key, cols)``: every distinct non-null raw value with its
    counting key (``key_of`` applied to it, rows whose key is null dropped)
    and the key's sketch columns.  Cleaning and hashing run once per
    distinct value; the table is written with ``checkpoint()`` and reported
    as broadcastable when it has at most ``BROADCAST_KEYS`` rows."""
    ensure_checkpoint_dir(df.sparkSession)
    distinct = df.select(F.col(raw).alias("_raw")).where(F.col("_raw").isNotNull()).distinct()
    keyed = distinct.select("_raw", key_of(F.col("_raw")).alias("key")).where(F.col("key").isNotNull())
    table = keyed.select(
        F.col("_raw").alias(raw), "key", bucket_array(F.col("key"), shape.width, shape.depth).alias("cols")
    ).checkpoint()
    return table, table.count() <= BROADCAST_KEYS


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared work folder
    and return the table read back (cuts lineage; survives executor loss)."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def key_table(rows: DataFrame, key: str, shape: SketchShape) -> tuple[DataFrame, bool]:
    """``(key, cols)`` for the distinct keys of ``rows``, written once with
    ``checkpoint()``, and whether it is small enough to broadcast."""
    ensure_checkpoint_dir(rows.sparkSession)
    cols = key_columns(rows, key, shape).checkpoint()
    return cols, cols.count() <= BROADCAST_KEYS


def attach_key_columns(rows: DataFrame, key: str, shape: SketchShape, table=None) -> DataFrame:
    """``rows`` with ``cols``, the key's column in every sketch row.

    The distinct keys are hashed once and written out with ``checkpoint()``
    (so they are computed a single time and counted exactly); the table is
    broadcast when it holds at most ``BROADCAST_KEYS`` keys, otherwise the
    hash is computed on every row.
    """
    if "cols" in rows.columns:
        return rows
    cols, small = table if table is not None else key_table(rows, key, shape)
    if small:
        return rows.join(F.broadcast(cols.select(key, "cols")), key)
    return rows.withColumn("cols", bucket_array(F.col(key), shape.width, shape.depth))


def running_estimates(
    rows: DataFrame,
    groups: Sequence[str],
    key: str,
    order: Sequence[str],
    shape: SketchShape,
    slice_col: str | None = None,
    table: tuple[DataFrame, bool] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Per-row running sketch estimates, folded to one value per key.

    ``rows`` holds ``groups`` (including the shard), ``key``, the ``order``
    columns and optionally ``slice_col`` (a slice number that grows with the
    order).  Returns ``(best, cell_counts)``:

    * ``best``: ``(*groups, key, estimate)``, each key's estimate just after
      its last arrival in its group;
    * ``cell_counts``: ``(*groups, slice, row, col, n)``, rows per cell and
      slice, from which whole-group sketches are summed.

    Rows are hash-partitioned once by ``(*groups[, slice])``; the running
    count window, the per-key folds and the counts all reuse that
    partitioning, so only small per-key tables move after it.  The folded
    per-key table is written once as a Parquet table in the shared work
    folder: both results are read from it instead of recomputing the sorted
    pass, and its lineage ends there.
    """
    g = list(groups)
    sliced = slice_col is not None
    carried = ["cols"] if "cols" in rows.columns else []
    base = rows.where(F.col(key).isNotNull()).select(
        *g, key, *order, (F.col(slice_col) if sliced else F.lit(0)).alias("_slice"), *carried
    )
    base = attach_key_columns(base, key, shape, table)
    base = base.repartition(*g, "_slice") if sliced else base.repartition(*g)
    spread = base.select(*g, "_slice", key, *order, F.posexplode_outer("cols").alias("row", "col")).withColumn(
        "row", F.col("row").cast("int")
    )
    within = Window.partitionBy(*g, "_slice", "row", "col").orderBy(*order)
    per_key = (
        spread.withColumn("_w", F.row_number().over(within))
        .groupBy(*g, "_slice", key, "row", "col")
        .agg(F.max("_w").alias("_w"), F.count(F.lit(1)).alias("n"))
    )
    per_key = materialize(per_key, "running-estimates")
    cell_counts = per_key.groupBy(*g, "_slice", "row", "col").agg(F.sum("n").alias("n"))
    if sliced:
        before = Window.partitionBy(*g, "row", "col").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        offsets = cell_counts.select(
            *g, "_slice", "row", "col", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_off")
        )
        per_key = per_key.join(offsets, [*g, "_slice", "row", "col"]).withColumn("_w", F.col("_w") + F.col("_off"))
    per_row = per_key.groupBy(*g, key, "row").agg(F.max("_w").alias("_last"))
    best = per_row.groupBy(*g, key).agg(F.min("_last").cast("long").alias("estimate"))
    return best, cell_counts.withColumnRenamed("_slice", "slice")


def top_k(df: DataFrame, groups: Sequence[str], k: int | None, score: str = "estimate", key: str = "key") -> DataFrame:
    """Rank rows per group by ``score`` descending, then ``key`` descending
    (byte order); keep ranks up to ``k`` (all when ``k`` is None)."""
    w = Window.partitionBy(*groups).orderBy(F.col(score).desc(), F.col(key).desc())
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def shard_candidates(
    rows: DataFrame,
    groups: Sequence[str],
    key: str,
    order: Sequence[str],
    params: HotKeyParams,
    slice_col: str | None = None,
    table: tuple[DataFrame, bool] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Each group's ``k`` best keys (``rank``, ``key``, ``estimate``) and its sketch's
    cells (``row``, ``col``, ``n``); ``groups`` includes the shard."""
    g = list(groups)
    if slice_col is not None and params.slices > 1:
        best, cells = running_estimates(rows, g, key, order, params.shape, slice_col, table)
        return top_k(best, g, params.k, key=key).select(*g, "rank", F.col(key).alias("key"), "estimate"), cells
    lists = materialize(shard_lists(rows.where(F.col(key).isNotNull()), g, key, order, params.shape, params.k), "shard-lists")
    best = lists.select(*g, F.posexplode("candidates").alias("_at", "_c"))
    return best.select(*g, (F.col("_at") + 1).alias("rank"), "_c.key", "_c.estimate"), lists.select(*g, F.inline("cells"))


@dataclass(frozen=True)
class HotKeyResult:
    """The stages of one run of the sharded method."""

    local: DataFrame  # (*groups, shard, rank, key, estimate)
    pooled: DataFrame  # (*groups, key, shards)
    merged: Sketch  # cells per group
    ranked: DataFrame  # (*groups, rank, key, estimate)


def sharded_hot_keys(
    rows: DataFrame,
    groups: Sequence[str],
    key: str,
    order: Sequence[str],
    params: HotKeyParams,
    shard: str = "shard",
    slice_col: str | None = None,
    table: tuple[DataFrame, bool] | None = None,
) -> HotKeyResult:
    """Run the sharded heavy-hitter method on prepared rows.

    ``rows`` holds the group columns, ``shard``, ``key`` (nulls are skipped),
    the ``order`` columns and optionally a time-slice column and the key's
    sketch columns ``cols``.  ``table`` is the ``(key, cols)`` table with
    its broadcast flag, computed here when not given.
    """
    g = list(groups)
    shape = params.shape
    if table is None:
        table = key_table(rows, key, shape)
    best, cell_counts = shard_candidates(rows, [*g, shard], key, order, params, slice_col, table)
    local = best.select(*g, F.col(shard).alias("shard"), "rank", "key", "estimate")
    pooled = local.groupBy(*g, "key").agg(F.count(F.lit(1)).cast("int").alias("shards"))
    merged_cells = cell_counts.groupBy(*g, "row", "col").agg(F.sum("n").cast("long").alias("cnt"))
    merged = Sketch(merged_cells, shape, tuple(g))
    pooled_cols = attach_key_columns(pooled.select(*g, F.col("key").alias(key)), key, shape, table)
    spread = pooled_cols.select(*g, F.col(key).alias("key"), F.posexplode_outer("cols").alias("row", "col")).withColumn(
        "row", F.col("row").cast("int")
    )
    # Cells unfold from small files, which Spark would take for a table to broadcast.
    estimates = spread.join(merged_cells.hint("merge"), [*g, "row", "col"], "left").groupBy(*g, "key").agg(
        F.min(F.coalesce(F.col("cnt"), F.lit(0))).cast("long").alias("estimate")
    )
    ranked = top_k(estimates, g, None).select(*g, "rank", "key", "estimate")
    return HotKeyResult(local, pooled, merged, ranked)


def window_candidates(summaries: DataFrame) -> DataFrame:
    """The candidates of every window and shard, one for each row, ranked."""
    best = summaries.select("window_start", "window_end", "shard", F.posexplode("candidates").alias("_at", "_c"))
    return best.select("window_start", "window_end", "shard", (F.col("_at") + 1).alias("rank"), "_c.key", "_c.estimate")


def window_hot_keys(rows: DataFrame, order: Sequence[str], params: HotKeyParams) -> HotKeyResult:
    """The sharded method on sliding windows of the first ``order`` column.  ``rows``
    holds ``shard``, ``key`` (not null) and the ``order`` columns."""
    w = ["window_start", "window_end"]
    summaries = materialize(window_summaries(rows, order, params.shape, params.k, params.size_s, params.slide_s), "window-summaries")
    local = window_candidates(summaries)
    merged = merge_shards(summaries, params.shape)
    cells = merged.select(*w, F.posexplode("counters").alias("_at", "cnt")).where(F.col("cnt") > 0)
    row = F.floor(F.col("_at") / F.lit(params.width)).cast("int")
    cells = cells.select(*w, row.alias("row"), F.pmod("_at", F.lit(params.width)).alias("col"), "cnt")
    pooled = local.groupBy(*w, "key").agg(F.count(F.lit(1)).cast("int").alias("shards"))
    return HotKeyResult(local, pooled, Sketch(cells, params.shape, tuple(w)), ranking(merged))


def alert_message(key: Column, estimate_col: Column) -> Column:
    """Alert text for a window's top key."""
    return F.format_string("The most popular category is %s with count %d.", key, estimate_col)

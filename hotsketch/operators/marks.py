"""Throughput samples: the speed of each worker at every N-th row it handles.

A worker's N-th rows are found without sorting its rows.  Rows are counted in short
slices of time, and running counts over the slices tell which of them hold an N-th
row; only those few are numbered one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotsketch.functions.timefn import epoch_ms

#: Length of a time slice in microseconds: a worker handles few rows in it.
SLICE_US = 100_000
#: From this distance on, N-th rows are so few that the slices with one go to every task.
BROADCAST_EVERY = 1_000


def worker_totals(rows: DataFrame, worker: Sequence[str], time: str) -> DataFrame:
    """Rows of each worker (``rows``) and the times of its first and last one in
    milliseconds (``first_ms``, ``last_ms``)."""
    return rows.groupBy(*worker).agg(
        F.count(F.lit(1)).alias("rows"), epoch_ms(F.min(time)).alias("first_ms"), epoch_ms(F.max(time)).alias("last_ms")
    )


def nth_rows(rows: DataFrame, worker: Sequence[str], time: str, every: int, before: DataFrame | None = None) -> DataFrame:
    """Each worker's rows whose number is a multiple of ``every``, in order of time.

    ``before`` may hold the ``rows`` that a worker has handled earlier.  Returns the
    worker, ``n`` and ``ms``, the row's time in milliseconds.  Rows of the same time
    may take their numbers in either order, which changes no result."""
    if every < 1:
        raise ValueError("every must be at least 1")
    cut = F.floor(F.unix_micros(time) / F.lit(SLICE_US))
    sliced = rows.select(*worker, F.col(time).alias("_time"), cut.alias("_slice"))
    counts = sliced.groupBy(*worker, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = F.sum("_rows").over(Window.partitionBy(*worker).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    offset = F.coalesce(earlier, F.lit(0))
    if before is not None:
        counts = counts.join(before.select(*worker, F.col("rows").alias("_before")), list(worker), "left")
        offset = offset + F.coalesce("_before", F.lit(0))
    counts = counts.withColumn("_offset", offset)
    holding = counts.where(F.floor((F.col("_offset") + F.col("_rows")) / every) > F.floor(F.col("_offset") / every))
    within = Window.partitionBy(*worker, "_slice").orderBy("_time")
    holding = holding.select(*worker, "_slice", "_offset")
    # Spark may take the rows for the smaller side and would send them all to the driver.
    both = sliced.join(F.broadcast(holding), [*worker, "_slice"]) if every >= BROADCAST_EVERY else sliced.hint("merge").join(holding, [*worker, "_slice"])
    numbered = both.withColumn(
        "n", F.col("_offset") + F.row_number().over(within)
    )
    return numbered.where(F.col("n") % every == 0).select(*worker, "n", epoch_ms(F.col("_time")).alias("ms"))


def throughput(hits: DataFrame, totals: DataFrame, worker: Sequence[str], every: int) -> DataFrame:
    """Samples (``events``, ``eps``, ``time_ms``) from the N-th rows.

    ``totals`` holds each worker's ``first_ms`` and, if it was measured before,
    ``mark_ms``, the time of its last N-th row.  A mark moves at every N-th row; one
    that comes within the same millisecond as the mark before gives no sample."""
    mark = F.coalesce(F.lag("ms").over(Window.partitionBy(*worker).orderBy("n")), F.col("mark_ms"), F.col("first_ms"))
    if "mark_ms" not in totals.columns:
        totals = totals.withColumn("mark_ms", F.lit(None).cast("long"))
    timed = hits.join(totals.select(*worker, "first_ms", "mark_ms"), list(worker)).withColumn("_elapsed", F.col("ms") - mark)
    return timed.where(F.col("_elapsed") > 0).select(
        *worker,
        F.col("n").alias("events"),
        (F.lit(every * 1000.0) / F.col("_elapsed")).alias("eps"),
        (F.col("ms") - F.col("first_ms")).alias("time_ms"),
    )

"""The metrics collector as batch jobs over purchase rows.

Each shard counts its rows in processing-time order; at every N-th row it
reports events per second since the previous mark, and at the end a finish
line with its run time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotsketch.functions.hashing import shard_of
from hotsketch.operators.marks import nth_rows, throughput, worker_totals
from hotsketch.operators.tables import read_written, upsert_by_key
from hotsketch.plans.hot_keys import heavy_hitters, window_lists
from hotsketch.session import work_dir
from hotsketch.sources.tables import purchases, worker_events

HEADER = "Core_ID,Events,EPS,time"


def _shard_rows(spark: SparkSession, tables_dir: str, shards: int) -> DataFrame:
    return purchases(spark, tables_dir).select("ingest_time", shard_of(F.col("event_id"), shards).alias("shard"))


def throughput_samples(spark: SparkSession, tables_dir: str, shards: int = 10, every: int = 100_000) -> DataFrame:
    """Events per second of each shard at every ``every``-th row (the mark
    starts at the shard's first row and moves at every such row)."""
    rows = _shard_rows(spark, tables_dir, shards)
    totals = worker_totals(rows, ["shard"], "ingest_time")
    return throughput(nth_rows(rows, ["shard"], "ingest_time", every), totals, ["shard"], every)


def metrics_log_lines(spark: SparkSession, tables_dir: str, cores: int = 10, every: int = 100_000) -> DataFrame:
    """The log lines a run with ``cores`` workers writes: samples and one
    finish line per worker (``cores, core_id, kind, line``)."""
    samples = throughput_samples(spark, tables_dir, cores, every).select(
        F.col("shard").alias("core_id"), F.lit("sample").alias("kind"),
        F.format_string("%d,%d,%.2f,%d", "shard", "events", "eps", "time_ms").alias("line"),
    )
    finish = worker_totals(_shard_rows(spark, tables_dir, cores), ["shard"], "ingest_time").select(
        F.col("shard").alias("core_id"), F.lit("finish").alias("kind"),
        F.format_string("%d,FINISH,%dms", "shard", F.col("last_ms") - F.col("first_ms")).alias("line"),
    )
    return samples.unionByName(finish).select(F.lit(cores).alias("cores"), "core_id", "kind", "line")


def run_lines(events: DataFrame, every: int) -> DataFrame:
    """The lines that each measured run writes, with their place ``at`` in the run.

    ``events`` holds ``run_id``, ``cores``, ``core_id`` and ``processed_at``.  After
    the header come samples and finish lines by time and worker.  ``started`` is when
    the run's first row was handled."""
    run, worker = ["cores", "run_id"], ["cores", "run_id", "core_id"]
    totals = worker_totals(events, worker, "processed_at")
    samples = throughput(nth_rows(events, worker, "processed_at", every), totals, worker, every).join(totals, worker)
    written = samples.select(
        *run, (F.col("first_ms") + F.col("time_ms")).alias("ms"), "core_id", F.lit(0).alias("kind"),
        F.format_string("%d,%d,%.2f,%d", "core_id", "events", "eps", "time_ms").alias("line"),
    ).unionByName(totals.select(
        *run, F.col("last_ms").alias("ms"), "core_id", F.lit(1).alias("kind"),
        F.format_string("%d,FINISH,%dms", "core_id", F.col("last_ms") - F.col("first_ms")).alias("line"),
    ))
    place = F.row_number().over(Window.partitionBy(*run).orderBy("ms", "core_id", "kind"))
    headers = totals.select(*run).distinct().select(*run, F.lit(0).alias("at"), F.lit(HEADER).alias("line"))
    started = events.groupBy(*run).agg(F.min("processed_at").alias("started"))
    return written.select(*run, place.alias("at"), "line").unionByName(headers).join(started, run)


#: Logged runs up to this many are sent to every task.
BROADCAST_RUNS = 1_000_000
LOG_DDL = "line_no long, line string, cores long, run_id long"


def append_runs(spark: SparkSession, events: DataFrame, log: str, every: int = 100_000) -> DataFrame:
    """Append the runs that the log at ``log`` doesn't hold yet, and return the log.

    There is one log for each number of cores.  New runs follow in order of their
    start, and their line numbers continue from the last line there; earlier lines
    are never written again.  A call that failed half-way can simply be repeated."""
    stored = read_written(spark, log, LOG_DDL)
    ends = stored.groupBy("cores").agg((F.max("line_no") + 1).alias("_end"))
    logged = stored.select("cores", "run_id").distinct()
    # A shuffle by run would put a long run into one task, so the list of runs travels.
    if logged.count() <= BROADCAST_RUNS:
        logged = F.broadcast(logged)
    fresh = events.join(logged, ["cores", "run_id"], "left_anti")
    lines = run_lines(fresh, every)
    lengths = lines.groupBy("cores", "run_id", "started").agg(F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("cores").orderBy("started", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce("_end", F.lit(0)) + F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    offsets = lengths.join(ends, "cores", "left").select("cores", "run_id", offset.alias("_offset"))
    numbered = lines.join(offsets, ["cores", "run_id"]).select((F.col("_offset") + F.col("at")).alias("line_no"), "line", "cores", "run_id")
    # Lines are few: one file for each run.
    numbered.repartition("cores", "run_id").write.mode("append").partitionBy("cores", "run_id").parquet(log)
    return read_written(spark, log, LOG_DDL)


def metrics_log_runs(spark: SparkSession, tables_dir: str, every: int = 100_000, log: str | None = None) -> DataFrame:
    """The logs of all measured runs, one for each number of cores."""
    target = log or os.path.join(work_dir(spark, "run_logs"), "log")
    return append_runs(spark, worker_events(spark, tables_dir), target, every).select("cores", "line_no", "run_id", "line")


def append_metrics_logs(lines: DataFrame, out_dir: str) -> None:
    """Append a run's lines under ``out_dir/cores=<n>/`` as text, with the
    header line once per run and parallelism level; earlier runs stay."""
    header = lines.select("cores").distinct().select("cores", F.lit(HEADER).alias("line"))
    body = lines.select("cores", "line")
    header.unionByName(body).write.mode("append").partitionBy("cores").text(out_dir)


def metrics_log_sink(spark: SparkSession, tables_dir: str, cores: int = 10, every: int = 100_000, logs: str | None = None) -> DataFrame:
    """Derive the collector's lines from the purchases and append them to the log
    files under ``logs``, after those of earlier runs; returns the lines of this run."""
    lines = metrics_log_lines(spark, tables_dir, cores, every)
    append_metrics_logs(lines, logs or os.path.join(work_dir(spark, "metrics_logs"), "logs"))
    return lines


def write_window_lists(spark: SparkSession, lists: DataFrame, table: str) -> DataFrame:
    """Upsert per-window lists keyed by ``window_start``: rewriting a window
    replaces it.  Returns the stored table."""
    return upsert_by_key(spark, lists, table, key=["window_start"], order=None, buckets=16)


def result_sink(spark: SparkSession, tables_dir: str, table: str | None = None, **kw) -> DataFrame:
    """Each window's ranked ``(estimate, key)`` list, written idempotently."""
    lists = window_lists(heavy_hitters(spark, tables_dir, **kw))
    target = table or os.path.join(work_dir(spark, "result_sink"), "hot_keys")
    return write_window_lists(spark, lists, target)

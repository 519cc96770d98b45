"""Throughput and latency log analysis.

Throughput logs hold one file per run setting, ``metrics-<cores>-cores.csv``,
with sample lines ``core,events,eps,time_ms``, finish lines
``core,FINISH,<n>ms`` and a header repeated by every appended run.  Latency
logs hold one latency in milliseconds per line in ``latency-<delay>.txt``,
where the nominal input rate is ``1000 / delay`` items per second.

All files are read at once as tables of lines; the file name becomes a
column.  Lines that cannot be typed are kept apart (quarantined) rather than
failing the job.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotsketch.functions.text import parse_decimal, strip_ws
from hotsketch.session import work_dir
from hotsketch.sources.tables import latency_lines, throughput_lines

HEADER = "Core_ID,Events,EPS,time"
CORES_PATTERN = r"metrics-([0-9]+)-cores\.csv$"
DELAY_PATTERN = r"latency-([0-9]+(\.[0-9]+)?)\.txt$"


def _try_long(c: Column) -> Column:
    return c.try_cast("bigint")


def _classified_metric_lines(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), ",")
    n = F.size(fields)
    cores = F.regexp_extract(F.col("file_path"), CORES_PATTERN, 1)
    status = (
        F.when(strip_ws(F.col("line")) == "", F.lit("blank"))
        .when(F.col("line") == HEADER, F.lit("header"))
        .when((n < 3) | (n > 4), F.lit("wrong_field_count"))
        .when(cores == "", F.lit("bad_file_name"))
        .otherwise(F.lit("ok"))
    )
    return lines.select(
        "file_path", "line_no", "line",
        F.when(cores != "", cores.cast("int")).alias("cores"),
        fields[0].alias("f1"), fields[1].alias("f2"), fields[2].alias("f3"),
        F.when(n == 4, fields[3]).alias("f4"),
        status.alias("status"),
    )


def metrics_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throughput log lines split into fields and tagged with their file's cores."""
    classified = _classified_metric_lines(throughput_lines(spark, tables_dir))
    return classified.where(F.col("status") == "ok").select(
        "file_path", "line_no", "cores", "f1", "f2", "f3", "f4"
    )


def metrics_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throughput log lines with the wrong number of fields or an unreadable file name."""
    classified = _classified_metric_lines(throughput_lines(spark, tables_dir))
    return classified.where(F.col("status").isin("wrong_field_count", "bad_file_name")).select(
        "file_path", "line_no", "line", "status"
    )


def _typed(scan: DataFrame) -> DataFrame:
    is_finish = F.col("f2") == "FINISH"
    duration = _try_long(F.regexp_extract(F.col("f3"), r"^(.*)ms$", 1))
    duration = F.when(F.col("f3").endswith("ms"), duration)
    core = F.col("f1").try_cast("int")
    events = _try_long(F.col("f2"))
    eps = F.col("f3").try_cast("double")
    time_ms = _try_long(F.col("f4"))
    typed = scan.select(
        "file_path", "line_no", "cores",
        F.when(is_finish, F.lit("finish")).otherwise(F.lit("sample")).alias("kind"),
        core.alias("core_id"),
        F.when(~is_finish, events).alias("events"),
        F.when(~is_finish, eps).alias("eps"),
        F.when(~is_finish, time_ms).alias("time_ms"),
        F.when(is_finish, duration).alias("duration_ms"),
    )
    ok = F.col("core_id").isNotNull() & F.when(
        F.col("kind") == "finish", F.col("duration_ms").isNotNull()
    ).otherwise(F.col("events").isNotNull() & F.col("eps").isNotNull() & F.col("time_ms").isNotNull())
    return typed.withColumn("_ok", ok)


def typed_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throughput lines typed as samples or finish lines; unparsable lines are left out."""
    return _typed(metrics_log_scan(spark, tables_dir)).where("_ok").drop("_ok")


def metrics_split(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed throughput lines; those that don't parse go to the ``quarantine`` table."""
    metrics_split_quarantine(spark, tables_dir).write.parquet(quarantine or os.path.join(work_dir(spark, "metrics_split"), "quarantine"))
    return typed_metrics(spark, tables_dir)


def metrics_split_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throughput lines of the right shape whose fields do not parse."""
    scan = metrics_log_scan(spark, tables_dir)
    bad = _typed(scan).where(~F.col("_ok")).select("file_path", "line_no")
    return scan.join(bad, ["file_path", "line_no"], "left_semi")


def runtime_by_parallelism(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean run time in seconds per parallelism level, from finish lines."""
    fin = typed_metrics(spark, tables_dir).where(F.col("kind") == "finish")
    return fin.groupBy("cores").agg(
        F.count(F.lit(1)).alias("finish_lines"), (F.avg("duration_ms") / 1000.0).alias("avg_runtime_s")
    )


def _capacity(samples: DataFrame) -> DataFrame:
    cores = F.col("cores")
    return samples.groupBy("cores").agg(
        F.count(F.lit(1)).alias("samples"),
        F.floor(F.avg("eps") * 10 * cores).cast("long").alias("mean_capacity"),
        F.floor(F.max("eps") * 10 * cores).cast("long").alias("peak_capacity"),
        F.floor(F.stddev_samp("eps") * 10 * F.sqrt(cores)).cast("long").alias("spread_capacity"),
    )


def window_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parallelism level: mean, peak and spread of events per 10 s window."""
    samples = typed_metrics(spark, tables_dir).where(F.col("kind") == "sample")
    return _capacity(samples)


def parallelism_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run time and 10-second capacity figures per parallelism level."""
    typed = typed_metrics(spark, tables_dir)
    runtime = typed.where(F.col("kind") == "finish").groupBy("cores").agg(
        F.count(F.lit(1)).alias("finish_lines"), (F.avg("duration_ms") / 1000.0).alias("avg_runtime_s")
    )
    cap = _capacity(typed.where(F.col("kind") == "sample"))
    both = runtime.join(cap, "cores", "full")
    return both.select(
        "cores",
        F.coalesce(F.col("finish_lines"), F.lit(0)).cast("long").alias("finish_lines"),
        "avg_runtime_s",
        F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
        "mean_capacity", "peak_capacity", "spread_capacity",
    )


def parallel_speedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speedup and efficiency of each parallelism level against one worker."""
    rt = runtime_by_parallelism(spark, tables_dir)
    base = F.max(F.when(F.col("cores") == 1, F.col("avg_runtime_s"))).over(Window.partitionBy(F.lit(0)))
    speed = F.when(F.col("avg_runtime_s") != 0, F.col("_base") / F.col("avg_runtime_s"))
    return (
        rt.withColumn("_base", base)
        .withColumn("speedup", speed)
        .select("cores", "avg_runtime_s", "speedup", (F.col("speedup") / F.col("cores")).alias("efficiency"))
    )


def throughput_series(spark: SparkSession, tables_dir: str, cores: int = 17) -> DataFrame:
    """Event rate against elapsed seconds for the runs of one parallelism level."""
    typed = typed_metrics(spark, tables_dir)
    return (
        typed.where((F.col("kind") == "sample") & (F.col("cores") == cores))
        .select("file_path", "line_no", "core_id", (F.col("time_ms") / 1000.0).alias("time_s"), "eps")
        .orderBy("file_path", "time_s", "line_no")
    )


def _classified_latency_lines(lines: DataFrame) -> DataFrame:
    delay_txt = F.regexp_extract(F.col("file_path"), DELAY_PATTERN, 1)
    delay = F.when(delay_txt != "", delay_txt.cast("double"))
    text = strip_ws(F.col("line"))
    value = parse_decimal(text)
    status = (
        F.when(text == "", F.lit("blank"))
        .when(delay.isNull() | (delay <= 0), F.lit("bad_file_name"))
        .when(value.isNull(), F.lit("not_a_number"))
        .otherwise(F.lit("ok"))
    )
    return lines.select(
        "file_path", "line_no", "line",
        delay.alias("delay_ms"), (F.lit(1000.0) / delay).alias("rate"), value.alias("latency_ms"), status.alias("status"),
    )


def latency_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One latency per numeric line, with the delay and nominal rate of its file."""
    c = _classified_latency_lines(latency_lines(spark, tables_dir))
    return c.where(F.col("status") == "ok").select("file_path", "line_no", "delay_ms", "rate", "latency_ms")


def latency_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency lines that are neither blank nor a number (or whose file name has no delay)."""
    c = _classified_latency_lines(latency_lines(spark, tables_dir))
    return c.where(F.col("status").isin("not_a_number", "bad_file_name")).select("file_path", "line_no", "line", "status")


#: Share of the lines on each side of a percentile that are sorted to find it.
NEAR = 0.001


def latency_summary(spark: SparkSession, tables_dir: str, q: float = 0.99, not_numbers: str | None = None) -> DataFrame:
    """Mean and interpolated 99th-percentile latency per nominal input rate.  How many
    lines of each file aren't numbers is written to the ``not_numbers`` table."""
    latency_not_numbers(spark, tables_dir).write.parquet(not_numbers or os.path.join(work_dir(spark, "latency"), "not_numbers"))
    return summarise_latencies(latency_log_scan(spark, tables_dir), q)


def summarise_latencies(scan: DataFrame, q: float) -> DataFrame:
    """Lines, mean and percentile ``q`` of the latencies of each rate.

    The percentile is exact (linear interpolation between order statistics).
    Lines are counted per value and per range of values; a running count then
    goes only through the range that holds the percentile.  Ranges are cut at
    approximate percentiles, which decide how much is sorted, not the result.
    """
    log, value, n = ["rate", "delay_ms"], F.col("latency_ms"), F.col("n")
    edges = scan.groupBy(*log).agg(F.percentile_approx(value, [max(0.0, q - NEAR), min(1.0, q + NEAR)], 10_000).alias("edges"))
    per_value = scan.groupBy(*log, "latency_ms").agg(F.count(F.lit(1)).alias("n"))
    part = F.when(value < F.col("edges")[0], 0).when(value <= F.col("edges")[1], 1).otherwise(2)
    ranged = per_value.join(F.broadcast(edges), log).select(*log, "latency_ms", "n", part.alias("part"))

    parts = ranged.groupBy(*log, "part").agg(F.sum("n").alias("lines"), F.sum(value * n).alias("total"))
    whole = Window.partitionBy(*log)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    samples = F.sum("lines").over(whole)
    parts = parts.select(
        *log, "part", "lines", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"),
        samples.alias("samples"), (F.sum("total").over(whole) / samples).alias("mean_ms"), ((samples - 1) * F.lit(q)).alias("position"),
    )
    parts = parts.withColumn("low", F.floor("position")).withColumn("high", F.ceil("position"))
    holding = parts.where("high >= before and low < before + lines").drop("lines")

    running = Window.partitionBy(*log, "part").orderBy("latency_ms").rowsBetween(Window.unboundedPreceding, 0)
    counted = ranged.join(F.broadcast(holding), [*log, "part"]).withColumn("through", F.col("before") + F.sum("n").over(running))

    def at(rank: str) -> Column:
        return F.max(F.when((F.col(rank) < F.col("through")) & (F.col(rank) >= F.col("through") - n), value))

    found = counted.groupBy(*log, "samples", "mean_ms", "position", "low", "high").agg(at("low").alias("low_ms"), at("high").alias("high_ms"))
    between = (F.col("high") - F.col("position")) * F.col("low_ms") + (F.col("position") - F.col("low")) * F.col("high_ms")
    p99 = F.when(F.col("low_ms") == F.col("high_ms"), F.col("low_ms")).otherwise(between)
    return found.select("rate", "delay_ms", F.col("samples").cast("long"), "mean_ms", p99.alias("p99_ms")).orderBy("rate")


def latency_not_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of latency lines per file that are not numbers."""
    return latency_quarantine(spark, tables_dir).groupBy("file_path").agg(F.count(F.lit(1)).alias("not_numbers"))


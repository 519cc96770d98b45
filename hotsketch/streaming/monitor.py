"""A monitor in front of an analysis: rows pass unchanged, and each worker's speed is kept.

Every micro-batch is written on first, so that the next stage never waits for a
sample.  The rows just written are then measured: they are counted for each worker, and
only workers that reach an N-th row are looked at more closely.  What a worker has
handled so far (its rows, first time and last mark) is a small table that each
micro-batch reads from the one before and writes anew.  All tables are keyed by
micro-batch: one that runs again after a failure replaces what it wrote and starts from
the same table, so nothing is lost or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hotsketch.functions.hashing import shard_of
from hotsketch.operators.marks import nth_rows, throughput, worker_totals
from hotsketch.operators.tables import read_written
from hotsketch.session import work_dir
from hotsketch.sources.tables import purchases, worker_events
from hotsketch.streaming.replay import replay_batches, stage_replay

SAMPLE_DDL = "events long, eps double, time_ms long"


def batch_monitor(out_dir: str, worker: Mapping[str, Column], time: str, every: int):
    """The step that handles one micro-batch (see ``start_monitor``)."""
    names = list(worker)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, f"batch={batch_id}"

        def written(table: str, content: DataFrame) -> DataFrame:
            path = os.path.join(out_dir, table, part)
            content.write.mode("overwrite").parquet(path)
            return spark.read.schema(content.schema).parquet(path)

        rows = written("rows", batch).select(*[c.alias(n) for n, c in worker.items()], F.col(time).alias("_at"))

        seen = worker_totals(rows, names, "_at").drop("last_ms")
        workers = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name in names)
        progress = os.path.join(out_dir, "progress")
        before = read_written(spark, f"{progress}/batch={batch_id - 1}", f"{workers}, rows long, first_ms long, mark_ms long")
        known = before.select(*names, F.col("rows").alias("_rows"), F.col("first_ms").alias("_first"), "mark_ms")
        both = written("counts", seen.join(known, names, "full").select(
            *names,
            F.coalesce("_rows", F.lit(0)).alias("earlier"),
            (F.coalesce("rows", F.lit(0)) + F.coalesce("_rows", F.lit(0))).alias("rows"),
            F.coalesce("_first", "first_ms").alias("first_ms"),
            "mark_ms",
        ).coalesce(1))
        # The workers with an N-th row in this micro-batch: never more than such rows.
        reached = both.where(F.floor(F.col("rows") / every) > F.floor(F.col("earlier") / every)).select(*names)
        hits = written("marks", nth_rows(rows.join(F.broadcast(reached), names, "left_semi"), names, "_at", every, before))
        throughput(hits, both, names, every).write.mode("overwrite").parquet(os.path.join(out_dir, "samples", part))
        last = hits.groupBy(*names).agg(F.max("ms").alias("_last"))
        marked = both.drop("earlier").join(last, names, "left").withColumn("mark_ms", F.coalesce("_last", "mark_ms")).drop("_last")
        marked.coalesce(1).write.mode("overwrite").parquet(f"{progress}/{part}")

    return handle


def start_monitor(
    stream: DataFrame, out_dir: str, checkpoint: str, worker: Mapping[str, Column], time: str, every: int = 100_000, available_now: bool = True
) -> StreamingQuery:
    """Pass a stream on to ``out_dir/rows`` and write throughput samples to
    ``out_dir/samples``.

    ``worker`` names the columns that tell workers apart.  Rows must arrive in order
    of ``time``; those that name no worker pass without being measured.  At each ``every``-th row of a worker the sample gives its rows so
    far (``events``), the rows per second since the last such row (``eps``) and the
    milliseconds since its first row (``time_ms``).  Started again with the same
    folders, the monitor goes on where it stopped."""
    writer = stream.writeStream.foreachBatch(batch_monitor(out_dir, worker, time, every)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def monitor_workers(spark: SparkSession, rows: DataFrame, order: tuple[str, ...], worker: Mapping[str, Column], every: int, rows_per_file: int, name: str) -> str:
    """Run the monitor over a stored table in order of time; returns its folder."""
    base = work_dir(spark, name)
    folder = stage_replay(spark, rows, os.path.join(base, "input"), rows_per_file, end_marker=False, order=order)
    stream = replay_batches(spark, folder, rows_per_file, rows.schema)
    start_monitor(stream, os.path.join(base, "out"), os.path.join(base, "checkpoint"), worker, order[0], every).awaitTermination()
    return os.path.join(base, "out")


def stream_monitor(spark: SparkSession, tables_dir: str, every: int = 100_000, rows_per_file: int = 1_000_000) -> DataFrame:
    """The purchases that workers handle, passed on unchanged while each worker's
    events per second are recorded beside them."""
    rows = worker_events(spark, tables_dir)
    worker = {name: F.col(name) for name in ("run_id", "cores", "core_id")}
    out = monitor_workers(spark, rows, ("processed_at", *worker), worker, every, rows_per_file, "monitor")
    return read_written(spark, os.path.join(out, "rows"), rows.schema.toDDL()).select(*rows.columns)


def stream_throughput_samples(spark: SparkSession, tables_dir: str, shards: int = 10, every: int = 100_000, rows_per_file: int = 250_000) -> DataFrame:
    """Events per second of each shard of the purchases at every ``every``-th row."""
    worker = {"shard": shard_of(F.col("event_id"), shards)}
    out = monitor_workers(spark, purchases(spark, tables_dir), ("ingest_time", "event_id"), worker, every, rows_per_file, "throughput")
    return read_written(spark, os.path.join(out, "samples"), f"shard int, {SAMPLE_DDL}").select("shard", "events", "eps", "time_ms")

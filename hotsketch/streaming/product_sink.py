"""A sink in which all purchases of a product share one partition.

The partition follows from a hash of the product code alone, so it is the same in
every micro-batch, after a restart and in batch runs.  Nothing has to be shuffled to
find it: Spark only gathers rows so that files aren't too small, and spreads a
partition over several files where one product sells a large part of everything.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hotsketch.operators.tables import exists, read_written
from hotsketch.session import work_dir
from hotsketch.sources.tables import PURCHASE_SCHEMA, purchases
from hotsketch.streaming.replay import replay_batches, stage_replay

PARTITIONS = 16


def product_partition(product: Column, partitions: int) -> Column:
    """The partition of a product code; rows without one share a partition."""
    return F.pmod(F.xxhash64(product), F.lit(partitions)).cast("int")


class ProductSink:
    """A folder ``partition_id=<p>/batch=<b>`` of purchases.

    The number of partitions is kept with the sink; opening it with another number
    raises an error, because products would change their partition."""

    def __init__(self, spark: SparkSession, path: str, partitions: int = PARTITIONS) -> None:
        if partitions < 1:
            raise ValueError("partitions must be at least 1")
        self.spark, self.path, self.partitions = spark, path, partitions
        layout = f"{path}/_layout"
        if exists(spark, f"{layout}/_SUCCESS"):
            stored = spark.read.schema("partitions int").json(layout).first()["partitions"]
            if stored != partitions:
                raise ValueError(f"{path} has {stored} partitions, not {partitions}")
        else:
            spark.range(1).select(F.lit(partitions).alias("partitions")).write.mode("overwrite").json(layout)

    def write(self, rows: DataFrame, batch_id: int = 0) -> None:
        """Add a batch of rows.  The same batch written again replaces itself."""
        placed = rows.select(
            *PURCHASE_SCHEMA.fieldNames(),
            product_partition(F.col("product_id"), self.partitions).alias("partition_id"),
            F.lit(batch_id).cast("long").alias("batch"),
        )
        writer = placed.hint("rebalance", "partition_id").write.partitionBy("partition_id", "batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{self.path}/rows")

    def read(self) -> DataFrame:
        """All rows with their ``partition_id``."""
        schema = PURCHASE_SCHEMA.toDDL() + ", partition_id int, batch long"
        return read_written(self.spark, f"{self.path}/rows", schema).drop("batch")


def start_product_sink(stream: DataFrame, sink: ProductSink, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write a stream of purchases to the sink as they arrive."""
    writer = stream.writeStream.foreachBatch(sink.write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def stream_product_sink(spark: SparkSession, tables_dir: str, partitions: int = PARTITIONS, rows_per_file: int = 250_000) -> DataFrame:
    """The purchases, written to the sink as a stream; returns what it holds."""
    base = work_dir(spark, "product_sink")
    rows = purchases(spark, tables_dir)
    folder = stage_replay(spark, rows, os.path.join(base, "input"), rows_per_file, end_marker=False)
    sink = ProductSink(spark, os.path.join(base, "sink"), partitions)
    start_product_sink(replay_batches(spark, folder, rows_per_file), sink, os.path.join(base, "checkpoint")).awaitTermination()
    return sink.read()


def partition_by_product(spark: SparkSession, tables_dir: str, partitions: int = PARTITIONS, out: str | None = None) -> DataFrame:
    """The purchases, written to the sink in one batch; returns what it holds."""
    sink = ProductSink(spark, out or os.path.join(work_dir(spark, "by_product"), "sink"), partitions)
    sink.write(purchases(spark, tables_dir))
    return sink.read()

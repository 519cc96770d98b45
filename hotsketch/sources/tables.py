"""Readers for the shop's tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Readers
declare the columns they need, so Spark reads only those (column pruning
reaches the Parquet scan) and filters applied later are pushed into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

PURCHASE_DDL = (
    "event_id long, event_time timestamp, ingest_time timestamp, "
    "product_id string, product_name string, category string"
)

CATALOG_BOUND_COLUMNS = ["product_id", "product_name", "category"]

WEIGHT_SCHEMA = T.StructType(
    [
        T.StructField("set_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

WORKER_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("cores", T.LongType()),
        T.StructField("core_id", T.LongType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("product_id", T.StringType()),
    ]
)

LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase rows, as delivered (repeats included)."""
    return spark.read.schema(PURCHASE_SCHEMA).parquet(table_path(tables_dir, "purchase_events"))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw product list with every column."""
    return read_table(spark, tables_dir, "product_catalog")


def weight_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "weight_sets")
    return df.select("set_name", "category", df["weight"].cast("double").alias("weight"))


def throughput_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(table_path(tables_dir, "throughput_lines"))


def latency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(table_path(tables_dir, "latency_lines"))


def stored_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero counters of the sketches that separate runs have written."""
    return read_table(spark, tables_dir, "stored_sketches")


def worker_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each purchase that a worker handled in a measured run."""
    return spark.read.schema(WORKER_EVENT_SCHEMA).parquet(table_path(tables_dir, "worker_events"))

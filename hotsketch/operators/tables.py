"""Keyed, idempotent writes to Parquet tables.

A keyed table is cut into buckets by a hash of its key.  A merge rewrites only
the buckets that the new rows touch, each into a new folder, and then publishes
a version: a small file that names the folder of every bucket.  Folders are
never changed once a version names them, so a reader, or a job that starts again
after a crash, finds the last published version whole.  Old folders stay until
the storage's own rules clear them.  A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotsketch.session import ensure_checkpoint_dir

BUCKET = "_bucket"
VERSIONS = "_versions"


def file_system(spark: SparkSession, path: str):
    """The Hadoop path and file system of a location."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = file_system(spark, path)
    return bool(fs.exists(hpath))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing has been written there.
    A table that exists but can't be read raises an error."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Version:
    """A published state of a keyed table: the folder of each bucket that has rows."""

    number: int
    buckets: int
    schema: str
    folders: dict[str, str]


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The last published version, or None if there is none yet."""
    hpath, fs = file_system(spark, f"{path}/{VERSIONS}")
    if not fs.exists(hpath):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    published = max((name for name in names if name.endswith(".json")), default=None)
    if published is None:
        return None
    lines = spark.sparkContext._jvm.org.apache.commons.io.IOUtils
    stream = fs.open(file_system(spark, f"{path}/{VERSIONS}/{published}")[0])
    try:
        return Version(**json.loads(lines.toString(stream, "UTF-8")))
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, version: Version) -> None:
    """Make a version the current one.  It is written aside and renamed, so that no
    reader sees half of it."""
    name = f"{path}/{VERSIONS}/{version.number:012}"
    target, fs = file_system(spark, f"{name}.json")
    draft, _ = file_system(spark, f"{name}-{uuid.uuid4().hex}.draft")
    stream = fs.create(draft)
    stream.write(json.dumps(vars(version)).encode())
    stream.close()
    if not fs.rename(draft, target):
        raise OSError(f"version {version.number} of {path} could not be published")


def read_keyed(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The current version of a keyed table; before the first one, an empty table
    with the given schema."""
    version = current_version(spark, path)
    if version is None or not version.folders:
        return spark.createDataFrame([], version.schema if version else schema)
    return spark.read.schema(version.schema).parquet(*(f"{path}/{folder}" for folder in version.folders.values()))


def upsert_by_key(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    key: Sequence[str],
    order: Sequence[str] | None = None,
    buckets: int = 16,
    combine=None,
) -> DataFrame:
    """Merge ``new_rows``, one for each key, into the table at ``path``.

    Per key, the row with the smallest ``order`` wins (``order=None``: the new
    row replaces the stored one).  ``combine``, if given, is a function of the
    union of stored and new rows (with a ``_new`` flag) returning one row per
    key, for merges such as adding counts.  ``buckets`` holds for a new table; a
    stored one keeps its own.  Returns the table as stored.
    """
    ensure_checkpoint_dir(spark)
    columns = new_rows.columns
    before = current_version(spark, path)
    if before is None:
        before = Version(0, buckets, new_rows.schema.toDDL(), {})
    bucket = F.pmod(F.xxhash64(*key), F.lit(before.buckets)).cast("int")
    merged = new_rows
    if before.folders:
        merged = new_rows.checkpoint()
        # At most one value for each bucket: those that this merge rewrites.
        touched = {str(r[0]) for r in merged.select(bucket).distinct().collect()} & set(before.folders)
        if touched:
            old = spark.read.schema(before.schema).parquet(*(f"{path}/{before.folders[b]}" for b in sorted(touched)))
            both = old.select(*columns, F.lit(False).alias("_new")).unionByName(merged.withColumn("_new", F.lit(True)))
            merged = (combine or _one_per_key(columns, key, order))(both).select(*columns)
    folder = f"data/{uuid.uuid4().hex}"
    merged.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
    hpath, fs = file_system(spark, f"{path}/{folder}")
    written = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    folders = before.folders | {name.split("=")[1]: f"{folder}/{name}" for name in written}
    publish(spark, path, Version(before.number + 1, before.buckets, before.schema, folders))
    return read_keyed(spark, path)


def _one_per_key(columns: Sequence[str], key: Sequence[str], order: Sequence[str] | None):
    first = [F.col(c) for c in order] if order else [~F.col("_new")]
    rest = [F.col(c) for c in columns if c not in key and c not in (order or ())]

    def merge(both: DataFrame) -> DataFrame:
        return both.groupBy(*key).agg(F.min(F.struct(*first, *rest)).alias("_r")).select(*key, "_r.*")

    return merge

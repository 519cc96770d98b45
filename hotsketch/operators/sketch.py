"""Count-Min sketches as sparse tables of counters.

A sketch of ``depth`` rows and ``width`` columns is stored as the table
``(*groups, row, col, cnt)`` of its non-zero counters; an absent cell is 0.
Each counted item adds 1 to one counter in every row: the column is the floor
modulus of the key's MurmurHash3 with the row number as seed.

Building never hashes every input row.  Rows are first counted per key
(Spark combines map-side, so the shuffle carries one record per group and
key per task), only the distinct keys are hashed, and the per-key counts are
spread onto their cells and summed.  Merging is a union and a sum, so
sketches built on any split of the data add up to the sketch of the whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotsketch.functions.hashing import bucket_array, murmur3_32

HASH_NAME = "murmur3_x86_32"


class SketchShapeError(ValueError):
    """Sketches of different width, depth or hash cannot be combined."""


@dataclass(frozen=True)
class SketchShape:
    width: int
    depth: int
    hash_name: str = HASH_NAME

    def __post_init__(self) -> None:
        if self.width < 1 or self.depth < 1:
            raise ValueError("sketch width and depth must be at least 1")


@dataclass(frozen=True)
class Sketch:
    """Counter cells ``(*groups, row, col, cnt)`` with the shape that made them."""

    cells: DataFrame
    shape: SketchShape
    groups: tuple[str, ...] = ()


def key_columns(keys: DataFrame, key: str, shape: SketchShape) -> DataFrame:
    """``(key, cols)``: for each distinct non-null key, its column in every row.

    Callers explode ``cols`` with ``posexplode_outer``: the plain generator
    lets the optimizer infer a ``size(cols) > 0`` filter and push it below
    the ``distinct``, which would hash every input row instead of every key.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return distinct.select(key, bucket_array(F.col(key), shape.width, shape.depth).alias("cols"))


def key_hashes(keys: DataFrame, key: str, depth: int) -> DataFrame:
    """``(key, row, h)``: the signed hash of each distinct non-null key with
    every row's seed.  Columns for any width are ``pmod(h, width)``."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    hashes = F.transform(F.sequence(F.lit(0), F.lit(depth - 1)), lambda r: murmur3_32(F.col(key), r))
    return distinct.select(key, F.posexplode_outer(hashes).alias("row", "h")).select(
        key, F.col("row").cast("int").alias("row"), "h"
    )


def key_buckets(keys: DataFrame, key: str, shape: SketchShape) -> DataFrame:
    """``(key, row, col)``: one row per distinct key and sketch row."""
    return key_columns(keys, key, shape).select(key, F.posexplode_outer("cols").alias("row", "col")).select(
        key, F.col("row").cast("int").alias("row"), "col"
    )


def cells_from_counts(
    counts: DataFrame, groups: Sequence[str], key: str, shape: SketchShape, count_col: str = "cnt"
) -> DataFrame:
    """Spread per-key counts ``(*groups, key, count_col)`` onto sketch cells."""
    cols = key_columns(counts, key, shape)
    spread = counts.join(cols, key).select(
        *groups, F.posexplode_outer("cols").alias("row", "col"), F.col(count_col).alias("cnt")
    )
    return (
        spread.groupBy(*groups, F.col("row").cast("int").alias("row"), "col")
        .agg(F.sum("cnt").cast("long").alias("cnt"))
    )


def build_sketch(
    df: DataFrame, key: Column | str, shape: SketchShape, groups: Sequence[str] = ()
) -> Sketch:
    """Sketch of the non-null values of ``key`` per group; every row counts."""
    key_col = F.col(key) if isinstance(key, str) else key
    counts = (
        df.select(*groups, key_col.alias("_key"))
        .where(F.col("_key").isNotNull())
        .groupBy(*groups, "_key")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return Sketch(cells_from_counts(counts, groups, "_key", shape), shape, tuple(groups))


def sketch_totals(sketch: Sketch) -> DataFrame:
    """Items counted per group: the sum of the counters of sketch row 0."""
    return (
        sketch.cells.where(F.col("row") == 0)
        .groupBy(*sketch.groups)
        .agg(F.sum("cnt").cast("long").alias("total"))
    )


def merge_sketches(sketches: Sequence[Sketch], groups: Sequence[str] = ()) -> Sketch:
    """Add sketches of one shape cell by cell, keeping only ``groups``.

    Raises ``SketchShapeError`` when the shapes differ.
    """
    if not sketches:
        raise ValueError("nothing to merge")
    shape = sketches[0].shape
    for s in sketches[1:]:
        if s.shape != shape:
            raise SketchShapeError(f"cannot merge a {s.shape} sketch into a {shape} sketch")
    union = sketches[0].cells.select(*groups, "row", "col", "cnt")
    for s in sketches[1:]:
        union = union.unionByName(s.cells.select(*groups, "row", "col", "cnt"))
    merged = union.groupBy(*groups, "row", "col").agg(F.sum("cnt").cast("long").alias("cnt"))
    return Sketch(merged.where(F.col("cnt") > 0), shape, tuple(groups))


def collapse(sketch: Sketch, groups: Sequence[str] = ()) -> Sketch:
    """Sum a grouped sketch over the groups it drops (for example all days)."""
    return merge_sketches([sketch], groups)


def check_stored_runs(cells: DataFrame, shape: SketchShape) -> DataFrame:
    """``run_id`` and ``fails`` for every run that stored a sketch: the first check
    it fails, or null if it can be merged into a sketch of ``shape``.

    A run must state the width, depth and hash on all its rows, keep to the
    sketch's cells with counts above 0, and count the same number of items in
    every sketch row, which a write that broke off does not.  A null fails.
    """
    def fails(ok: Column) -> Column:
        return ~F.bool_and(F.coalesce(ok, F.lit(False)))

    in_sketch = F.col("row").between(0, shape.depth - 1) & F.col("col").between(0, shape.width - 1) & (F.col("cnt") > 0)
    totals = F.array(*[F.coalesce(F.sum(F.when(F.col("row") == r, F.col("cnt"))), F.lit(0)) for r in range(shape.depth)])
    return cells.groupBy("run_id").agg(
        F.when(fails(F.col("width") == shape.width), "width")
        .when(fails(F.col("depth") == shape.depth), "depth")
        .when(fails(F.col("hash_name") == shape.hash_name), "hash_name")
        .when(fails(in_sketch), "cells")
        .when(F.array_min(totals) != F.array_max(totals), "totals")
        .alias("fails")
    )


def merge_stored_runs(cells: DataFrame, shape: SketchShape, groups: Sequence[str] = ()) -> Sketch:
    """Add the stored sketches of all runs that pass ``check_stored_runs``."""
    accepted = check_stored_runs(cells, shape).where(F.col("fails").isNull())
    merged = cells.join(accepted, "run_id", "left_semi").groupBy(*groups, "row", "col").agg(F.sum("cnt").cast("long").alias("cnt"))
    return Sketch(merged, shape, tuple(groups))


def estimate(sketch: Sketch, keys: DataFrame, key: str) -> DataFrame:
    """``(*groups, key, estimate)`` for every row of ``keys`` (which holds the
    sketch's group columns and ``key``): the smallest counter among the key's
    cells.  Untouched cells count 0, so unseen keys are estimated too."""
    shape = sketch.shape
    groups = list(sketch.groups)
    cols = key_columns(keys, key, shape)
    wanted = keys.select(*groups, key).where(F.col(key).isNotNull()).distinct()
    spread = wanted.join(cols, key).select(
        *groups, key, F.posexplode_outer("cols").alias("row", "col")
    ).withColumn("row", F.col("row").cast("int"))
    joined = spread.join(sketch.cells, [*groups, "row", "col"], "left")
    return joined.groupBy(*groups, key).agg(F.min(F.coalesce(F.col("cnt"), F.lit(0))).cast("long").alias("estimate"))


def save_sketch(sketch: Sketch, path: str) -> None:
    """Write the cells with the sketch's width, depth and hash name."""
    (
        sketch.cells.withColumn("width", F.lit(sketch.shape.width))
        .withColumn("depth", F.lit(sketch.shape.depth))
        .withColumn("hash_name", F.lit(sketch.shape.hash_name))
        .write.mode("overwrite")
        .parquet(path)
    )


def load_sketch(spark, path: str, groups: Sequence[str] = ()) -> Sketch:
    """Read a stored sketch; rejects a table that mixes shapes."""
    df = spark.read.parquet(path)
    shapes = df.select("width", "depth", "hash_name").distinct().limit(2).collect()
    if len(shapes) != 1:
        raise SketchShapeError(f"{path} holds {len(shapes)} sketch shapes")
    w, d, h = shapes[0]
    return Sketch(df.select(*groups, "row", "col", "cnt"), SketchShape(int(w), int(d), h), tuple(groups))

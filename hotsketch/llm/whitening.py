"""Whitening of whole-number vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are a matrix too tall for one machine.  Each step multiplies X
by a direction v, then the transpose of X by the result u, both as Spark jobs over
stored blocks of rows, and makes v and u orthogonal to all earlier ones.  X is then
a small two-diagonal matrix between the two sets of directions, whose singular
values and vectors give those of X.

A u has one entry per row.  It lies in the column space of X, so it is kept as the
short w with u = Xw, and tasks compute their entries again when they need them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotsketch.llm.components import stored

#: Numbers in one stored block of rows.
BLOCK = 1 << 19
#: Directions of which no more than this share is left count as used up.
NOTHING_LEFT = 1e-11


@dataclass(frozen=True)
class Centre:
    """Number of vectors and the sum of each dimension."""

    rows: int
    sums: np.ndarray

    def apart(self, x: np.ndarray) -> np.ndarray:
        """Rows less their mean; whole parts are subtracted first, so no digit is lost."""
        return (x - self.sums // self.rows) - self.sums % self.rows / self.rows

    def deviations(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact squared length of n times each centred row, and which of them fit a long."""
        fits = (self.apart(x) ** 2).sum(1) * float(self.rows) ** 2 < 2.0**63
        return ((self.rows * x - self.sums) ** 2).sum(1), fits


@dataclass(frozen=True)
class RowBlocks:
    """Vectors stored in blocks of rows."""

    table: DataFrame
    centre: Centre

    @classmethod
    def build(cls, vectors: DataFrame, width: int) -> RowBlocks | None:
        """From ``vec_id`` and ``vector``, arrays of ``width`` longs."""

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            step = max(1, BLOCK // width)
            for batch in batches:
                for at in range(0, batch.num_rows, step):
                    part = batch.slice(at, step)
                    ids = pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64()))
                    x = part.column("vector").flatten().to_numpy().tobytes()
                    yield pa.RecordBatch.from_arrays([ids, pa.array([x], pa.binary())], ["ids", "x"])

        table = stored(vectors.select("vec_id", "vector").mapInArrow(pack, "ids array<long>, x binary"), "rows")
        rows = table.agg(F.sum(F.size("ids"))).first()[0]
        return cls(table, Centre(rows, add_up(table, lambda x: x.sum(0), width, "long"))) if rows else None

    def total(self, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum over all blocks of what ``compute`` makes of the centred rows."""
        centre = self.centre
        return add_up(self.table, lambda x: compute(centre.apart(x)), len(centre.sums), "double")


def add_up(table: DataFrame, compute: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """Sum of ``compute`` over all blocks.  Tasks add up their own blocks, and Spark
    adds up entry by entry, so only the result comes to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("x"):
                part = compute(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total)), "value": total})

    sums = table.select("x").mapInArrow(run, f"i long, value {kind}").groupBy("i").agg(F.sum("value").alias("value"))
    found = sums.toArrow().sort_by("i")
    return found.column("value").to_numpy()


def orthogonal(vector: np.ndarray, to: np.ndarray) -> np.ndarray:
    """What is left of a vector without its parts along orthonormal rows; the second
    pass removes what rounding left in the first."""
    for _ in range(2):
        vector = vector - to.T @ (to @ vector)
    return vector


def principal_axes(blocks: RowBlocks, count: int, tolerance: float = 1e-14) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``count`` strongest axes of the centred rows as unit vectors, the variance
    along each, and the total variance.

    Steps go on until the axes are settled and the variance not yet explored is too
    small to hide a stronger one, at most as many as there are dimensions.  Axes
    without variance are left out.
    """
    width = len(blocks.centre.sums)
    total = float(blocks.total(lambda c: np.array([(c * c).sum()]))[0])
    if total == 0:
        return np.zeros((0, width)), np.zeros(0), 0.0
    least = NOTHING_LEFT * np.sqrt(total)
    draw = np.random.default_rng(1)
    right, left, small = np.zeros((0, width)), np.zeros((0, width)), np.zeros((width, width))
    direction, beta = draw.normal(size=width), 0.0
    direction /= np.linalg.norm(direction)
    for step in range(width):
        right = np.vstack([right, direction])
        small[step - 1, step] = beta
        # u = Xv without its parts along earlier u, written as X times w.
        w = direction - beta * left[-1] if step else direction
        along = blocks.total(lambda c, w=w, left=left: (c @ np.vstack([left, w]).T).T @ (c @ w))
        w = w - along[:-1] @ left
        alpha = np.sqrt(max(0.0, along[-1] - along[:-1] @ along[:-1]))
        if alpha > least:
            product = blocks.total(lambda c, w=w / alpha: np.append(c.T @ (c @ w), ((c @ w) ** 2).sum()))
            length = np.sqrt(product[-1])
            left, alpha, following = np.vstack([left, w / alpha / length]), alpha * length, product[:-1] / length
        else:
            left, alpha, following = np.vstack([left, np.zeros(width)]), 0.0, np.zeros(width)
        small[step, step] = alpha
        if step + 1 == width:
            break
        following = orthogonal(following, right)
        beta = float(np.linalg.norm(following))
        singular, unexplored = np.linalg.svd(small[: step + 1, : step + 1]), total - (small**2).sum()
        settled = beta * np.abs(singular[0][-1, :count]).max() <= tolerance * singular[1][0]
        if settled and step + 1 >= count and unexplored < singular[1][count - 1] ** 2:
            break
        if beta <= least:
            # All that this start can reach is explored: go on in a new direction.
            following, beta = orthogonal(draw.normal(size=width), right), 0.0
        direction = orthogonal(following / np.linalg.norm(following), right)
        direction /= np.linalg.norm(direction)
    steps = len(right)
    _, values, axes = np.linalg.svd(small[:steps, :steps])
    real = np.flatnonzero(values[:count] > least)
    return axes[real] @ right, values[real] ** 2 / blocks.centre.rows, total / blocks.centre.rows


def whiten(vectors: DataFrame, count: int = 8, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Every vector on the strongest principal axes, scaled to unit variance.

    ``vector`` is an array of whole numbers.  Rows without one, with a null in it or
    of another length than most take no part.  Returns a row per vector and
    component, numbered from 1: ``vec_id``, ``component``, ``n`` vectors,
    ``deviation`` (the exact sum of squares of n times the centred vector; null beyond
    a long), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``, the largest difference between the covariance of ``whitened``
    and the identity.  Fewer components come back if the vectors vary in fewer
    directions, none if they are all equal.  Repeated rows count and return each time;
    other columns are not read.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("vector"))
    rows = rows.where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    blocks = length and RowBlocks.build(rows.where(F.size("vector") == length["n"]), length["n"])
    if not blocks:
        return spark.createDataFrame([], schema)
    axes, variances, total = principal_axes(blocks, min(count, length["n"]))
    k = len(axes)
    if not k:
        return spark.createDataFrame([], schema)
    scaled, centre = axes / np.sqrt(variances)[:, None], blocks.centre

    def moments(c: np.ndarray) -> np.ndarray:
        y = c @ scaled.T
        return np.append((y.T @ y).ravel(), y.sum(0))

    moment = blocks.total(moments) / centre.rows
    covariance = moment[: k * k].reshape(k, k) - np.outer(moment[k * k :], moment[k * k :])
    error = float(np.abs(covariance - np.eye(k)).max())
    explained = variances / total

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in zip(batch.column("ids"), batch.column("x"), strict=True):
                x = np.frombuffer(block.as_buffer(), np.int64).reshape(len(ids), -1)
                deviation, fits = centre.deviations(x)
                times = len(ids)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids.values.take(pa.array(np.repeat(np.arange(times), k))),
                    "component": pa.array(np.tile(np.arange(1, k + 1), times), pa.int32()),
                    "n": np.full(times * k, centre.rows),
                    "deviation": pa.array(np.repeat(deviation, k), pa.int64(), mask=np.repeat(~fits, k)),
                    "whitened": (centre.apart(x) @ scaled.T).ravel(),
                    "explained": np.tile(explained, times),
                    "identity_error": np.full(times * k, error),
                })

    return blocks.table.mapInArrow(project, schema)

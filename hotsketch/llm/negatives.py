"""Hard negatives: vectors of another label that come close to an anchor's positives.

Rows are packed into R-trees by sort-tile-recursive packing, one tree for each few
thousand rows.  A node's bounding box gives an interval for each coordinate, and
with them the smallest and largest inner product that an anchor can have with
anything inside.  A best-first search takes the box with the largest possible
product next, and skips boxes outside the wanted scores or strictly below the
k-th result so far.  Labels are one more coordinate of the boxes.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotsketch.llm.components import stored

#: Rows in a leaf, children of an inner node, and anchors that one task row carries.
LEAF, FAN, ANCHORS = 128, 8, 512
#: Rows of a tree; Arrow batches of the stored rows are at most this long by default.
TREE_ROWS = 10_000


def tile_order(x: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The order of rows in which each ``leaf`` of them form one tile.

    Rows are sorted by the first column and cut in slabs, each slab is sorted by the
    second column and cut again, and so on."""

    def tile(rows: np.ndarray, column: int) -> np.ndarray:
        leaves = math.ceil(len(rows) / leaf)
        left = x.shape[1] - column
        rows = rows[np.argsort(x[rows, column], kind="stable")]
        if leaves <= 1 or left == 1:
            return rows
        # At least two slabs a level, so that columns aren't used up on slabs of one.
        slabs = max(2, math.ceil(leaves ** (1 / left)))
        step = math.ceil(leaves / slabs) * leaf
        return np.concatenate([tile(rows[at : at + step], column + 1) for at in range(0, len(rows), step)])

    return tile(np.arange(len(x)), 0)


@dataclass
class RTree:
    """Rows in packed order and the boxes of all nodes, leaves first.

    ``points`` has the label as its first column.  ``first`` and ``last`` are a
    node's children: rows for a leaf, nodes otherwise."""

    ids: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    last: np.ndarray
    leaves: int

    @classmethod
    def of_packed(cls, ids: np.ndarray, points: np.ndarray, leaf: int = LEAF, fan: int = FAN) -> RTree:
        """The tree over rows that are already in packed order."""
        at = np.arange(0, len(points), leaf)
        low, high = [np.minimum.reduceat(points, at)], [np.maximum.reduceat(points, at)]
        first, last = [at], [np.append(at[1:], len(points))]
        base, leaves = 0, len(at)
        while len(low[-1]) > 1:
            at = np.arange(0, len(low[-1]), fan)
            first.append(base + at)
            last.append(base + np.append(at[1:], len(low[-1])))
            base += len(low[-1])
            low.append(np.minimum.reduceat(low[-1], at))
            high.append(np.maximum.reduceat(high[-1], at))
        return cls(ids, points, *(np.concatenate(part) for part in (low, high, first, last)), leaves)

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest inner product of each anchor with each node."""
        low, high = self.low[:, 1:], self.high[:, 1:]
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ low.T + down @ high.T, up @ high.T + down @ low.T

    def search(self, anchor: np.ndarray, label: int, same: bool, ranges: np.ndarray, k: int, least, most, skip: int | None = None) -> list[list[tuple[int, int]]]:
        """For each score range ``(lowest, highest)``, its ``k`` best rows as
        ``(score, id)``, ties to the smaller id.  ``same`` asks for rows of the
        anchor's label, else for all others; ``least`` and ``most`` are the anchor's
        bounds for all nodes."""
        best: list[list[tuple[int, int]]] = [[] for _ in ranges]
        floor, ceiling = ranges[:, 0].copy(), ranges[:, 1]
        queue = [(-most[-1], len(self.low) - 1)]
        while queue:
            top, node = heapq.heappop(queue)
            if -top < floor.min():
                break
            if not ((floor <= -top) & (ceiling >= least[node])).any():
                continue
            if node >= self.leaves:
                children = np.arange(self.first[node], self.last[node])
                lowest, highest = self.low[children, 0], self.high[children, 0]
                fits = (lowest <= label) & (highest >= label) if same else (lowest != label) | (highest != label)
                for child in children[fits & (most[children] >= floor.min())]:
                    heapq.heappush(queue, (-most[child], int(child)))
                continue
            rows = slice(self.first[node], self.last[node])
            score = self.points[rows, 1:] @ anchor
            fits = ((self.points[rows, 0] == label) == same) & (score >= floor.min())
            if skip is not None:
                fits &= self.ids[rows] != skip
            score, ids = score[fits], self.ids[rows][fits]
            for i in range(len(ranges)) if len(score) else ():
                inside = (score >= floor[i]) & (score <= ceiling[i])
                if inside.any():
                    merged = best[i] + list(zip(score[inside].tolist(), ids[inside].tolist(), strict=True))
                    best[i] = sorted(merged, key=lambda r: (-r[0], r[1]))[:k]
                    if len(best[i]) == k:
                        floor[i] = max(floor[i], best[i][-1][0])
        return best


def build_trees(rows: DataFrame) -> DataFrame:
    """Trees over all rows (``vec_id``, ``label``, ``vector``), one a row: its rows in
    packed order, and ``bucket``, by which anchors meet it.

    Spark cuts the first slabs, by label and first coordinate; the id spreads rows
    that are equal in both."""
    trees = max(1, math.ceil(rows.count() / TREE_ROWS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points = batch.column("vec_id").to_numpy(), with_label(batch)
            # The label first, then the coordinates that differ most.
            spread = 1 + np.argsort(-points[:, 1:].var(0), kind="stable")
            order = tile_order(points[:, [0, *spread]])
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array([int(ids.min()) * 0x9E3779B1 % (1 << 31) % trees], pa.int32()),
                "ids": pa.array([ids[order]], pa.list_(pa.int64())),
                "points": pa.array([points[order].tobytes()], pa.binary()),
            })

    lead = F.col("vector")[0]
    slabs = rows.repartitionByRange(trees, "label", lead, "vec_id").sortWithinPartitions("label", lead, "vec_id")
    return stored(slabs.mapInArrow(pack, "bucket int, ids array<long>, points binary"), "trees")


def with_label(batch: pa.RecordBatch) -> np.ndarray:
    """Label and vector of each row side by side, as doubles: they hold every
    product of the vectors let in, and their matrix products are fast."""
    x = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
    return np.column_stack([batch.column("label").to_numpy(), x])


def search_trees(anchors: DataFrame, trees: DataFrame, buckets: int, k: int, same: bool) -> DataFrame:
    """The best ``k`` rows of each tree for each anchor and score range.

    ``anchors`` has ``vec_id``, ``label``, ``vector`` and ``ranges``, an array of
    ``(id, lowest, highest)``.  Returns ``anchor_id``, ``range_id``, ``vec_id`` and
    ``score``.  Anchors travel in blocks, one copy to each bucket of trees."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, math.ceil(anchors.count() / ANCHORS))))
    blocks = anchors.groupBy(block.alias("block")).agg(F.collect_list(F.struct("vec_id", "label", "vector", "ranges")).alias("anchors"))
    met = blocks.select("anchors", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket")).join(trees.hint("shuffle_hash"), "bucket")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked, ids, data = (batch.column(c)[row].values if c != "points" else batch.column(c)[row] for c in ("anchors", "ids", "points"))
                points = np.frombuffer(data.as_buffer()).reshape(len(ids), -1)
                yield best_of_tree(RTree.of_packed(ids.to_numpy(), points), asked, k, same)

    return met.select("anchors", "ids", "points").mapInArrow(run, "anchor_id long, range_id long, vec_id long, score long")


def best_of_tree(tree: RTree, asked: pa.StructArray, k: int, same: bool) -> pa.RecordBatch:
    x = asked.field("vector").flatten().to_numpy().reshape(len(asked), -1).astype(np.float64)
    least, most = tree.bounds(x)
    found: list[tuple[int, int, int, int]] = []
    columns = (asked.field(c).to_pylist() for c in ("vec_id", "label", "ranges"))
    for i, (anchor, label, ranges) in enumerate(zip(*columns, strict=True)):
        limits = np.array([(r["lowest"], r["highest"]) for r in ranges], np.float64)
        best = tree.search(x[i], label, same, limits, k, least[i], most[i], anchor)
        found += [(anchor, r["id"], vec, int(score)) for r, rows in zip(ranges, best, strict=True) for score, vec in rows]
    table = np.array(found, np.int64).reshape(-1, 4)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in table.T], ["anchor_id", "range_id", "vec_id", "score"])


def first_of(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each anchor and range over all trees, with ``rank`` from 1."""
    place = F.row_number().over(Window.partitionBy("anchor_id", "range_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(
    table: DataFrame,
    is_anchor,
    positives: int = 5,
    negatives: int = 10,
    share: tuple[int, int] = (30, 90),
    vec_id: str = "vec_id",
    label: str = "label",
    vector: str = "vector",
) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``vector`` is an array of whole numbers and ``is_anchor`` a condition on
    ``vec_id``.  Positives are the rows of the anchor's label with the largest inner
    products; their negatives are the best rows of other labels whose product is
    between ``share`` percent of the positive's.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; ties go to the smaller id, and all rows there are come back
    if they are fewer.

    Rows with a null in any of the three columns or in the vector, of another length
    than most, or so large that a product could reach 2**52 take no part.  Rows
    that repeat an id count once.  An anchor without positives has no rows.  Other
    columns are not read.
    """
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<long>").alias("vector"))
    narrow = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))) * F.sqrt(F.size("vector").cast("double")) < 2.0**26
    rows = rows.dropna().where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()) & narrow)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = stored(rows.where(F.size("vector") == (length["n"] if length else 0)), "vectors")
    trees = build_trees(rows)
    buckets = max(1, trees.count())
    anchors = rows.where(is_anchor)
    anything = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(-(2**62)).alias("lowest"), F.lit(2**62).alias("highest")))
    near = first_of(search_trees(anchors.withColumn("ranges", anything), trees, buckets, positives, True), positives)
    near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    def percent(of: int, up: bool):
        """The smallest or largest whole score on the right side of a share of the positive's."""
        product = F.col("positive_score") * of
        rest = F.pmod(product, F.lit(100))
        return F.call_function("div", product - rest, F.lit(100)) + F.when(rest > 0, int(up)).otherwise(0)

    span = F.struct(F.col("positive_id").alias("id"), percent(share[0], True).alias("lowest"), percent(share[1], False).alias("highest"))
    ranges = near.groupBy("anchor_id").agg(F.collect_list(span).alias("ranges"))
    asking = anchors.join(ranges, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = first_of(search_trees(asking, trees, buckets, negatives, False), negatives)
    found = found.select("anchor_id", F.col("range_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(near, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

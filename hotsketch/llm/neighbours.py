"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised by its own codebook; a
pair of centroids is one cell of the index.  The inner product of a query with a
cell is the sum over the halves, so a heap walks the cells from the nearest on,
without looking at all pairs, until they hold enough entries.  Those are
compared exactly.

How many are enough is measured on the sample that trains the codebooks: the
share of entries that the walk must see to meet a given recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotsketch.llm.components import stored

#: Vectors that train the codebooks, and entries that one task compares at once.
SAMPLE, BLOCK = 20_000, 4_096
QUERY_BLOCK = 512


def k_means(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids after Lloyd's rounds from evenly spaced distinct rows."""
    distinct = np.unique(x, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(k, len(distinct))).astype(int)]
    for _ in range(rounds):
        near = nearest(x, centres)
        count = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * x @ centres.T, 1)


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of the two halves, the entries in each cell, and how many a
    search looks at."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray
    wanted: int

    def cells(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return nearest(x[:, :half], self.first), nearest(x[:, half:], self.second)

    def walk(self, query: np.ndarray) -> list[tuple[int, int]]:
        """Cells by falling inner product with their centroids, until they hold
        the wanted number of entries."""
        half = self.first.shape[1]
        a, b = -(self.first @ query[:half]), -(self.second @ query[half:])
        rows, columns = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
        heap, found, seen = [(a[rows[0]] + b[columns[0]], 0, 0)], [], 0
        while heap and seen < self.wanted:
            _, i, j = heapq.heappop(heap)
            cell = (int(rows[i]), int(columns[j]))
            if self.counts[cell]:
                found.append(cell)
                seen += self.counts[cell]
            if j + 1 < len(columns):
                heapq.heappush(heap, (a[rows[i]] + b[columns[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (a[rows[i + 1]] + b[columns[0]], i + 1, 0))
        return found


def needed_share(index: MultiIndex, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> float:
    """The share of entries that the walk must see so that the sample's own
    neighbours are found with the given recall."""
    chosen = sample[np.linspace(0, len(sample) - 1, min(queries, len(sample))).astype(int)]
    # Neighbours as rare in the sample as the wanted ones can be, at least a few.
    top = np.argsort(-(chosen @ sample.T), 1, kind="stable")[:, 1 : k + 1]
    i, j = index.cells(sample)
    half = index.first.shape[1]
    cell = -(chosen[:, :half] @ index.first.T)[:, i] - (chosen[:, half:] @ index.second.T)[:, j]
    place = np.stack([np.searchsorted(np.sort(c), c[t], side="right") for c, t in zip(cell, top, strict=True)])
    return float(np.quantile(place, recall)) / len(sample)


def build_index(entries: DataFrame, k: int, recall: float) -> tuple[MultiIndex, DataFrame] | None:
    """Train on a bounded sample, then assign every entry to its cell."""
    total = entries.count()
    if not total:
        return None
    drawn = entries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow().column("vector").combine_chunks()
    sample = drawn.flatten().to_numpy().reshape(len(drawn), -1)
    size, half = int(np.clip(np.sqrt(total / 32), 1, 256)), (sample.shape[1] + 1) // 2
    plain = MultiIndex(k_means(sample[:, :half], size), k_means(sample[:, half:], size), np.zeros((0, 0)), 0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            i, j = plain.cells(matrix(batch.column("vector")))
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "vector": batch.column("vector"), "i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32())})

    placed = stored(entries.select("vec_id", "vector").mapInArrow(assign, "vec_id long, vector array<double>, i int, j int"), "index")
    counts = np.zeros((len(plain.first), len(plain.second)), np.int64)
    for r in placed.groupBy("i", "j").count().collect():
        counts[r["i"], r["j"]] = r["count"]
    share = needed_share(plain, sample, k, recall)
    return MultiIndex(plain.first, plain.second, counts, int(share * total) + 10 * k), placed


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def usable(table: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``vector`` of rows that can be compared: no nulls, all
    numbers finite, not all zero, and of the most common length.  Rows that repeat
    an id count once."""
    vector = F.col(embedding).cast("array<double>")
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = table.where(F.col(vec_id).isNotNull() & fit).select(F.col(vec_id).cast("long").alias("vec_id"), vector.alias("vector"))
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def nearest_vectors(
    table: DataFrame, is_query, k: int = 20, recall: float = 0.97, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query.

    ``is_query`` is a condition on ``vec_id``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the exact inner product; ties go to the
    smaller id.  A query never finds itself; it finds all others if they are
    fewer than ``k``.  ``recall`` is what the search aims at on its sample.
    """
    spark = table.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    built = build_index(usable(table, vec_id, embedding), k, recall)
    if built is None:
        return empty
    index, placed = built

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, i, j = [], [], []
            for row, query in enumerate(matrix(batch.column("vector"))):
                cells: dict[int, list[int]] = {}
                for a, b in index.walk(query):
                    cells.setdefault(a, []).append(b)
                rows += [row] * len(cells)
                i, j = i + [*cells], j + [*cells.values()]
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_pydict({
                "i": pa.array(i, pa.int32()), "query_id": batch.column("vec_id").take(taken),
                "vector": batch.column("vector").take(taken), "cells": pa.array(j, pa.list_(pa.int32())),
            })

    def in_blocks(rows: DataFrame, size: int, per_row: dict[int, int], *columns: str) -> DataFrame:
        """Rows of one first-half cell packed into arrays of about ``size``."""
        slots = F.create_map(*[F.lit(x) for pair in ((i, -(-n // size)) for i, n in per_row.items()) for x in pair])
        slot = F.pmod(F.xxhash64(columns[0]), F.element_at(slots, F.col("i")))
        return rows.groupBy("i", slot.alias("slot")).agg(F.collect_list(F.struct(*columns)).alias("rows"))

    per_row = {i: int(n) for i, n in enumerate(index.counts.sum(1)) if n}
    queries = stored(placed.where(is_query).select("vec_id", "vector").repartition(spark.sparkContext.defaultParallelism).mapInArrow(route, "i int, query_id long, vector array<double>, cells array<int>"), "queries")
    asked = {r["i"]: r["count"] for r in queries.groupBy("i").count().collect()}
    if not asked:
        return empty
    entries = in_blocks(placed, BLOCK, per_row, "vec_id", "vector", "j").select("i", F.col("rows").alias("entries"))
    pairs = in_blocks(queries, QUERY_BLOCK, asked, "query_id", "vector", "cells").select("i", F.col("rows").alias("queries")).join(entries, "i")
    width = index.counts.shape[1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                q, e = (batch.column(c).slice(row, 1).flatten() for c in ("queries", "entries"))
                yield best_in_block(q, e, k, width)

    found = pairs.select("queries", "entries").repartition(F.rand(7)).mapInArrow(compare, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_in_block(queries: pa.StructArray, entries: pa.StructArray, k: int, width: int) -> pa.RecordBatch:
    """The best ``k`` entries of a block for each query, from the cells it asks for."""
    q_id, q, cells = (queries.field(c) for c in ("query_id", "vector", "cells"))
    e_id, e, j = (entries.field(c) for c in ("vec_id", "vector", "j"))
    q_id, e_id, j, q, e = q_id.to_numpy(), e_id.to_numpy(), j.to_numpy(), matrix(q), matrix(e)
    asked = np.zeros((len(q), width), bool)
    asked[np.repeat(np.arange(len(q)), cells.value_lengths().to_numpy()), cells.flatten().to_numpy()] = True
    rough = np.where(asked[:, j] & (q_id[:, None] != e_id), q @ e.T, -np.inf)
    # Products of whole matrices can differ in the last bits, so ties are settled on single products.
    last = np.partition(rough, -k, 1)[:, -k] if rough.shape[1] > k else np.full(len(q), -np.inf)
    a, b = np.nonzero((rough >= (last - 1e-9 * (1 + np.abs(last)))[:, None]) & (rough > -np.inf))
    score = (q[a] * e[b]).sum(1)
    order = np.lexsort((e_id[b], -score, a))
    a, b, score = a[order], b[order], score[order]
    top = np.arange(len(a)) - np.searchsorted(a, a) < k
    return pa.RecordBatch.from_pydict({"query_id": q_id[a[top]], "vec_id": e_id[b[top]], "score": score[top]})

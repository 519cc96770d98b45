"""Running sketches of sliding windows, each row moved once.

A window's shards are counted in ``(time, ...)`` order, as in ``shard_counts``.  Rows
are dealt by stretches of successive windows, not by window: overlapping windows of a
stretch read the same sorted rows, and a row moves again only where two stretches meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotsketch.operators.shard_counts import COUNTERS_A_STEP, add_rows, key_cells
from hotsketch.operators.sketch import SketchShape

SUMMARY_SCHEMA = (
    "window_start timestamp, window_end timestamp, shard int, counters array<long>, "
    "candidates array<struct<estimate:long,key:string>>"
)
MERGED_SCHEMA = (
    "window_start timestamp, window_end timestamp, counters array<long>, "
    "ranked array<struct<estimate:long,key:string>>"
)
#: Shards have smaller numbers than this, so that a window's number and a shard fit in one.
SHARDS = 1 << 20
#: A stretch has this many windows for each one that a row is in besides its first.
STRETCH = 8


def _lists(of: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    """``values`` as ``n`` lists; ``of`` says, in order, which list each belongs to."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(n + 1)).astype(np.int32)), values)


def _pairs(estimates: np.ndarray, keys: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(estimates, pa.int64()), pa.array(keys, pa.string())], ["estimate", "key"])


def _times(us: np.ndarray) -> pa.Array:
    return pa.array(us, pa.timestamp("us", "UTC"))


def _counters(column: pa.Array, cells: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, cells)


def _candidates(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, estimate and key of every pair in a column of candidate lists."""
    pairs, sizes = column.flatten(), np.diff(column.offsets.to_numpy())
    keys = np.array(pairs.field("key").to_pylist(), object)
    return np.repeat(np.arange(len(column)), sizes), pairs.field("estimate").to_numpy(zero_copy_only=False), keys


def stretch_windows(size: int, slide: int) -> int:
    """How many successive windows make a stretch."""
    return STRETCH * max(1, math.ceil(size / slide) - 1)


def by_stretch(rows: DataFrame, order: Sequence[str], size: int, slide: int) -> DataFrame:
    """``rows`` with their time ``t`` and ``stretch``, once for each stretch that has a
    window with the row: one or two.  Times are in microseconds."""
    t, length = F.unix_micros(F.col(order[0])), F.lit(slide * stretch_windows(size, slide))

    def part(us):
        return F.floor((us - F.pmod(us, length)) / length)

    parts = F.array_distinct(F.array(part(t), part(t - F.lit(size - slide))))
    return rows.select(F.explode(parts).alias("stretch"), "shard", "key", t.alias("t"), *order[1:])


def window_summaries(
    rows: DataFrame, order: Sequence[str], shape: SketchShape, k: int, size_s: float, slide_s: float,
    begun: DataFrame | None = None, closed_until: int | None = None,
) -> DataFrame:
    """One row for each sliding window and shard with rows (``SUMMARY_SCHEMA``): the
    sketch's counters, row by row, and the ``k`` best candidates, best first.

    ``rows`` holds ``shard``, ``key`` (not null) and the ``order`` columns, the first of
    which is the row's time.  Windows that earlier rows have ``begun`` (their summaries)
    go on from there; those that end by ``closed_until`` (microseconds) take no rows."""
    size, slide = (int(round(s * 1_000_000)) for s in (size_s, slide_s))
    if slide <= 0 or size < slide:
        raise ValueError("window size and slide must be positive, and the slide no longer than the window")
    width, depth = shape.width, shape.depth
    cells, most = width * depth, math.ceil(size / slide)
    stretch, step = stretch_windows(size, slide), max(1, COUNTERS_A_STEP // (cells * most))
    goes_on = begun is not None
    first_open = None if closed_until is None else (closed_until - size) // slide + 1

    def numbers(table: pa.Table, name: str) -> np.ndarray:
        return table[name].combine_chunks().to_numpy(zero_copy_only=False).astype(np.int64)

    def summaries(groups: np.ndarray, counters: np.ndarray, candidates: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        n, start = len(groups), groups // SHARDS * slide
        columns = {
            "window_start": _times(start),
            "window_end": _times(start + size),
            "shard": pa.array((groups % SHARDS).astype(np.int32)),
            "counters": _lists(np.arange(n).repeat(cells), n, pa.array(counters.ravel())),
            "candidates": _lists(candidates[:, 0], n, _pairs(candidates[:, 1], keys)),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # State of the windows that later rows may belong to, each numbered with its shard.
        groups, counters = np.zeros(0, np.int64), np.zeros((0, cells), np.int64)
        candidates, keys = np.zeros((0, 2), np.int64), np.array([], object)

        for whole in batches:
            for batch in (whole.slice(i, step) for i in range(0, whole.num_rows, step)):
                table = pa.Table.from_batches([batch])
                last_part, last_shard, last_t = (table[c][-1].as_py() for c in ("stretch", "shard", "t"))
                if goes_on:
                    # A begun window comes before all rows that it takes.
                    earlier, table = (table.filter(has(table["key"])) for has in (pc.is_null, pc.is_valid))
                    of, estimates, names = _candidates(earlier["candidates"].combine_chunks())
                    candidates = np.concatenate([candidates, np.column_stack([of + len(groups), estimates])])
                    keys = np.concatenate([keys, names])
                    groups = np.concatenate([groups, numbers(earlier, "t") // slide * SHARDS + numbers(earlier, "shard")])
                    counters = np.concatenate([counters, _counters(earlier["counters"].combine_chunks(), cells)])
                t, first = numbers(table, "t"), numbers(table, "stretch") * stretch
                low = np.maximum((t - size) // slide + 1, first if first_open is None else np.maximum(first, first_open))
                times = np.maximum(np.minimum(t // slide, first + stretch - 1) - low + 1, 0)
                row = np.repeat(np.arange(len(t)), times)
                number = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                known = len(groups)
                groups, place = np.unique(np.concatenate([groups, number * SHARDS + numbers(table, "shard")[row]]), return_inverse=True)
                if not len(groups):
                    continue
                grown = np.zeros((len(groups), cells), np.int64)
                grown[place[:known]] = counters
                candidates = np.column_stack([place[candidates[:, 0]], candidates[:, 1]])
                coded = table["key"].combine_chunks().dictionary_encode()
                code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
                names = np.array(coded.dictionary.to_pylist(), object)
                candidates, keys = add_rows(grown, candidates, keys, place[known:], code[row], names, width, depth, k)
                # Rows come by stretch, shard and time.
                stays = (groups % SHARDS == last_shard) & (groups // SHARDS // stretch == last_part)
                stays &= groups // SHARDS * slide + size > last_t
                kept, place = stays[candidates[:, 0]], np.where(stays, np.cumsum(stays), np.cumsum(~stays)) - 1
                candidates = np.column_stack([place[candidates[:, 0]], candidates[:, 1]])
                if not stays.all():
                    yield summaries(groups[~stays], grown[~stays], candidates[~kept], keys[~kept])
                groups, counters, candidates, keys = groups[stays], grown[stays], candidates[kept], keys[kept]
        if len(groups):
            yield summaries(groups, counters, candidates, keys)

    moved, state = by_stretch(rows, order, size, slide), []
    if goes_on:
        t, state = F.unix_micros("window_start"), ["counters", "candidates"]
        part = F.floor((t - F.pmod(t, F.lit(slide * stretch))) / F.lit(slide * stretch))
        moved = moved.unionByName(begun.select(part.alias("stretch"), "shard", t.alias("t"), *state), allowMissingColumns=True)
    # Nulls come first, so a begun window precedes a row of the same time.
    dealt = moved.repartition("stretch", "shard").sortWithinPartitions("stretch", "shard", "t", *order[1:])
    # Long runs of null lists are slow to pass to Python; empty ones aren't.
    lists = [F.coalesce(c, F.array().cast(dealt.schema[c].dataType)).alias(c) for c in state]
    return dealt.select("stretch", "shard", "key", "t", *lists).mapInArrow(run, SUMMARY_SCHEMA)


def merge_shards(summaries: DataFrame, shape: SketchShape) -> DataFrame:
    """One row for each window (``MERGED_SCHEMA``): its shards' counters added up, and
    all candidates by their estimate on the summed counters, then by key, both falling."""
    width, depth = shape.width, shape.depth

    def merge(table: pa.Table) -> pa.RecordBatch:
        start = table["window_start"].combine_chunks().cast(pa.int64()).to_numpy()
        first = np.flatnonzero(np.append(True, start[1:] != start[:-1]))
        window = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(start))))
        counters = np.add.reduceat(_counters(table["counters"].combine_chunks(), width * depth), first, axis=0)
        of, _, keys = _candidates(table["candidates"].combine_chunks())
        names, code = np.unique(keys, return_inverse=True)
        pairs = np.unique(window[of] * len(names) + code)
        of, code = pairs // len(names), pairs % len(names)
        cells = np.array([key_cells(name, width, depth) for name in names], np.int64)
        estimates = counters[of[:, None], cells[code]].min(axis=1)
        order = np.lexsort((-code, -estimates, of))
        ranked = _lists(of[order], len(first), _pairs(estimates[order], names[code[order]]))
        bounds = [table[c].combine_chunks().take(pa.array(first)) for c in ("window_start", "window_end")]
        summed = _lists(np.arange(len(first)).repeat(width * depth), len(first), pa.array(counters.ravel()))
        return pa.RecordBatch.from_arrays([*bounds, summed, ranked], ["window_start", "window_end", "counters", "ranked"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last window's shards, which may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            start = table["window_start"].combine_chunks().cast(pa.int64()).to_numpy()
            cut = int(np.searchsorted(start, start[-1])) if len(start) else 0
            if cut:
                yield merge(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None and rest.num_rows:
            yield merge(rest)

    shards = summaries.select("window_start", "window_end", "counters", "candidates")
    return shards.repartition("window_start").sortWithinPartitions("window_start").mapInArrow(run, MERGED_SCHEMA)


def ranking(merged: DataFrame) -> DataFrame:
    """Every window's ranked keys, one for each row."""
    listed = merged.select("window_start", "window_end", F.posexplode("ranked").alias("_at", "_c"))
    return listed.select("window_start", "window_end", (F.col("_at") + 1).alias("rank"), "_c.key", "_c.estimate")

"""Running sketches of many groups at once, with NumPy.

A group is for example one shard of one window.  Its state is the sketch's counters
and the k keys with the highest (estimate just after the key's last arrival, key);
rows add to it in order, however many calls they come in.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hotsketch.operators.sketch import SketchShape

MASK = 0xFFFFFFFF
#: Counters of all groups that one step works on.
COUNTERS_A_STEP = 4_000_000


def murmur3(data: bytes, seed: int) -> int:
    """MurmurHash3 x86-32 as a signed number, equal to the column expression."""

    def rotl(x: int, r: int) -> int:
        return ((x << r) | (x >> (32 - r))) & MASK

    def scramble(k: int) -> int:
        return (rotl((k * 0xCC9E2D51) & MASK, 15) * 0x1B873593) & MASK

    h, n = seed & MASK, len(data)
    tail_at = n - n % 4
    for i in range(0, tail_at, 4):
        h = (rotl(h ^ scramble(int.from_bytes(data[i : i + 4], "little")), 13) * 5 + 0xE6546B64) & MASK
    if n % 4:
        h ^= scramble(int.from_bytes(data[tail_at:], "little"))
    h ^= n
    h = ((h ^ (h >> 16)) * 0x85EBCA6B) & MASK
    h = ((h ^ (h >> 13)) * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


@lru_cache(maxsize=100_000)
def key_cells(key: str, width: int, depth: int) -> tuple[int, ...]:
    """The key's counter in each sketch row, numbered row by row."""
    return tuple(r * width + murmur3(key.encode("utf-8"), r) % width for r in range(depth))


def position_in_cell(cell: np.ndarray) -> np.ndarray:
    """How many earlier rows have the same cell."""
    order = np.argsort(cell, kind="stable")
    ordered = cell[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(cell) else np.zeros(0, np.int64)
    out = np.empty(len(cell), np.int64)
    out[order] = np.arange(len(cell)) - np.repeat(first, np.diff(np.append(first, len(cell))))
    return out


def add_rows(
    counters: np.ndarray, candidates: np.ndarray, cand_keys: np.ndarray, group: np.ndarray, code: np.ndarray, keys: np.ndarray,
    width: int, depth: int, k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Add rows, in order within each group, to ``counters`` (groups x cells, changed
    in place).  Row i has the key ``keys[code[i]]``.  Returns the new candidates: (group, estimate) pairs by group, best
    first, and their keys."""
    known, names = pd.factorize(np.concatenate([cand_keys, keys]))
    # Codes follow the order of the keys, so that ties can be settled on them.
    order = np.argsort(names)
    names, place = names[order], np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    old_code, code = place[known[: len(cand_keys)]], place[known[len(cand_keys) :]][code]
    cells = np.array([key_cells(name, width, depth) for name in names], np.int64).reshape(-1, depth)
    estimate = None
    for r in range(depth):
        cell = group * (depth * width) + cells[code, r]
        running = counters.ravel()[cell] + position_in_cell(cell) + 1
        estimate = running if estimate is None else np.minimum(estimate, running)
        # A cell's last row has its largest count.
        counters.reshape(-1)[cell] = running
    # A key's estimate just after its last arrival is its largest one so far.
    pairs = np.concatenate([candidates[:, 0], group]) * len(names) + np.concatenate([old_code, code])
    estimates = np.concatenate([candidates[:, 1], estimate])
    order = np.lexsort((estimates, pairs))
    last = order[np.append(pairs[order][1:] != pairs[order][:-1], True)]
    of, name, value = pairs[last] // len(names), pairs[last] % len(names), estimates[last]
    order = np.lexsort((-name, -value, of))
    best = order[np.arange(len(order)) - np.searchsorted(of[order], of[order]) < k]
    return np.column_stack([of[best], value[best]]), names[name[best]].astype(object)


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()


def _summaries(heads: pa.Table, counters: np.ndarray, candidates: np.ndarray, keys: np.ndarray, width: int) -> pa.RecordBatch:
    at = np.arange(len(counters) + 1)
    group, cell = np.nonzero(counters)
    cells = pa.StructArray.from_arrays(
        [pa.array((cell // width).astype(np.int32)), pa.array((cell % width).astype(np.int32)), pa.array(counters[group, cell])], ["row", "col", "n"]
    )
    pairs = pa.StructArray.from_arrays([pa.array(candidates[:, 1]), pa.array(keys, pa.string())], ["estimate", "key"])
    lists = [pa.ListArray.from_arrays(pa.array(np.searchsorted(of, at).astype(np.int32)), values) for of, values in ((group, cells), (candidates[:, 0], pairs))]
    columns = [c.combine_chunks() for c in heads.columns]
    return pa.RecordBatch.from_arrays([*columns, *lists], [*heads.column_names, "cells", "candidates"])


def shard_lists(rows: DataFrame, groups: Sequence[str], key: str, order: Sequence[str], shape: SketchShape, k: int) -> DataFrame:
    """One row for each group: its sketch's ``cells`` (row, col, n) above zero and its
    ``candidates`` (estimate, key), best first.  Keys must not be null.

    Rows move once and are sorted once.  A task counts them batch by batch and keeps
    only the state of the group that it is in, so a group may have any size."""
    g, (width, depth) = list(groups), (shape.width, shape.depth)
    step = max(1, COUNTERS_A_STEP // (width * depth))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, counters, candidates, keys = None, None, np.zeros((0, 2), np.int64), np.array([], object)
        for whole in batches:
            for batch in (whole.slice(i, step) for i in range(0, whole.num_rows, step)):
                table = pa.Table.from_batches([batch]).select(g)
                if head is not None:
                    table = pa.concat_tables([head, table])
                change = np.zeros(table.num_rows, bool)
                for column in table.columns:
                    codes = _codes(column)
                    change[1:] |= codes[1:] != codes[:-1]
                group, first = np.cumsum(change), np.append(0, np.flatnonzero(change))
                grown = np.zeros((len(first), width * depth), np.int64)
                if head is not None:
                    grown[0], group = counters[0], group[1:]
                coded = batch.column(len(g)).dictionary_encode()
                names = np.array(coded.dictionary.to_pylist(), object)
                candidates, keys = add_rows(grown, candidates, keys, group, coded.indices.to_numpy(), names, width, depth, k)
                heads, last = table.take(pa.array(first)), len(first) - 1
                done = int(np.searchsorted(candidates[:, 0], last))
                if last:
                    yield _summaries(heads.slice(0, last), grown[:last], candidates[:done], keys[:done], width)
                head, counters = heads.slice(last), grown[last:]
                candidates, keys = candidates[done:] - [last, 0], keys[done:]
        if head is not None:
            yield _summaries(head, counters, candidates, keys, width)

    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in g)
    moved = rows.select(*g, key, *[c for c in order if c not in g]).repartition(*g).sortWithinPartitions(*g, *order)
    return moved.select(*g, key).mapInArrow(run, f"{kinds}, cells array<struct<row:int,col:int,n:long>>, candidates array<struct<estimate:long,key:string>>")

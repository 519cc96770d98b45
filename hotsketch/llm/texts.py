"""Text columns as Arrow batches and as flat byte arrays.

Operators that work on raw text run in ``mapInArrow``.  A batch is cut into
slices of half a megabyte, so a task's memory follows the slice and the
longest single text, not the number of rows in a batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 512 << 10


def release_memory() -> None:
    """Give freed memory back to the system.  Python workers outlive their tasks,
    and what they keep counts towards the executor's limit."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array in one array, and the n + 1 offsets
    between its texts.  Nulls are empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, at - at[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``limit`` bytes of text each; a
    longer text stands alone."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    at = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + limit, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end
    release_memory()


def map_texts(
    docs: DataFrame,
    doc_id: str,
    text: str,
    compute: Callable[[pa.Array], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """One row per document: its id as ``doc_id`` and the columns that
    ``compute`` makes of a string array without nulls.

    ``schema`` is the DDL of those columns.  No other column of ``docs`` is
    read, so names that clash do no harm.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                made = compute(part.column("text").fill_null(""))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *made.values()], ["doc_id", *made])

    wanted = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return wanted.mapInArrow(run, f"doc_id {kind}, {schema}")


def segment_sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets, 0 for empty ranges."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[at[1:]] - total[at[:-1]]

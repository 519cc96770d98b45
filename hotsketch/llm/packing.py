"""Best-fit packing of tokenised documents into sequences of a fixed length.

Packing runs in bulk-synchronous steps, one for each document length from the
longest down.  A step matches all documents of its length with the sorted gaps
at once: each goes to the smallest gap that holds it (its successor), documents
that want the same gap are told apart by their rank, and the gaps shrink before
the next step.

Lengths are whole numbers up to the sequence length, so documents and gaps are
kept as runs of equal size.  The steps see only the number of documents of each
length; ranks are dealt out and looked up on the executors.  What reaches the
driver has as many rows as a sequence has tokens, however large the corpus.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotsketch.llm.bpe import ByteBPE
from hotsketch.llm.texts import slices
from hotsketch.session import work_dir

#: Documents whose ranks one task deals out.
RANKED_ROWS = 200_000


def token_pieces(
    docs: DataFrame, codec: ByteBPE, capacity: int, end_id: int, doc_id: str = "doc_id", text: str = "text", ids: bool = False
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those longer than
    ``capacity``.  Only the first piece of a document can be shorter.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers) and,
    if asked for, the ``ids`` themselves.  A null or empty text is one piece
    that holds the end id alone.  Repeated rows are documents of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4")
        for batch in batches:
            for part in slices(batch, "text"):
                rows, kept = [], []
                for i, t in enumerate(part.column("text").to_pylist()):
                    tokens = np.concatenate([codec.encode_whole(t or ""), end])
                    first = (len(tokens) - 1) % capacity + 1
                    cuts = [0, *range(first, len(tokens) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append((i, k, a, b - a, zlib.crc32(tokens[a:b].tobytes())))
                        if ids:
                            kept.append(tokens[a:b])
                table = np.array(rows, np.int64)
                columns = {"doc_id": part.column("doc_id").take(pa.array(table[:, 0])), "piece": pa.array(table[:, 1], pa.int32())}
                columns |= {name: pa.array(table[:, 2 + c]) for c, name in enumerate(("start", "length", "ids_crc32"))}
                if ids:
                    columns["ids"] = pa.array(kept, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    wanted = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids
    return wanted.mapInArrow(run, schema)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the documents of each length go.

    ``counts`` has the number of documents by length.  Each row of the result
    is (length, first rank, end rank, first sequence, documents side by side in
    a sequence, offset of the first of them).
    """
    gaps: list[tuple[int, int, int]] = []  # size, first sequence, number of sequences; sorted
    plan, opened = [], 0
    for length in sorted((n for n in counts if counts[n]), reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                size, sequence, number = gaps.pop(at)
            else:
                side = capacity // length
                size, sequence, number = capacity, opened, -(-(total - rank) // side)
                opened += number
            side = size // length
            filled, rest = divmod(min(total - rank, number * side), side)
            for n, each in ((filled, side), (1 if rest else 0, rest)):
                if n:
                    plan.append((length, rank, rank + n * each, sequence, each, capacity - size))
                    if size > each * length:
                        insort(gaps, (size - each * length, sequence, n))
                    rank, sequence, number = rank + n * each, sequence + n, number - n
            if number:
                insort(gaps, (size, sequence, number))
    return plan


def ranked(items: DataFrame, group: str, order: list[str], rows: int) -> DataFrame:
    """Add ``rank``, from 0 within each value of ``group``.

    A group of any size is spread over blocks: rows are numbered in their block
    and start where the blocks before it end.
    """
    blocks = -(-rows // RANKED_ROWS)
    items = items.withColumn("block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = items.groupBy(group, "block").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy(group, "block").orderBy(*order)) - 1
    numbered = items.withColumn("inside", inside).join(starts.drop("count"), [group, "block"])
    return numbered.withColumn("rank", F.col("inside") + F.col("before")).drop("inside", "before", "block")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` and must give the same
    rows each time it is read: pass a stored table.  Every piece is placed once;
    offsets in a sequence are gapless from 0.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        best_fit(counts, capacity),
        "length long, first_rank long, end_rank long, first_sequence long, side long, first_offset long",
    )
    order = [c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns]
    items = ranked(pieces, "length", order, sum(counts.values())).alias("i")
    inside = (F.col("i.length") == F.col("p.length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    step = F.col("rank") - F.col("first_rank")
    return items.join(F.broadcast(plan.alias("p")), inside).select(
        *[F.col(f"i.`{c}`") for c in pieces.columns],
        (F.col("first_sequence") + F.floor(step / F.col("side"))).alias("sequence_id"),
        (F.col("first_offset") + step % F.col("side") * F.col("i.length")).alias("offset"),
    )


def pack_documents(
    docs: DataFrame, codec: ByteBPE, capacity: int = 1024, end_id: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenise, cut and pack a table of documents: the columns of
    ``token_pieces`` with ``sequence_id`` and ``offset``.

    The pieces are stored once in the shared work folder, so that counting and
    placing them see the same rows and no text is tokenised twice.
    """
    path = work_dir(docs.sparkSession, "token-pieces")
    token_pieces(docs, codec, capacity, end_id, doc_id, text).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), capacity)

"""Removal of passages that an earlier document already holds.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Three passes find all such strings without
comparing documents in pairs:

1. Every string of ``length`` bytes has a smallest hash among its short
   substrings; neighbouring strings with the same one form a piece.  Equal
   strings have equal smallest hashes, so only pieces whose hash occurs in two
   documents can matter.
2. Those pieces are cut out and dealt to shards by that hash.  A shard sorts the
   distinct ones that may share a string into a Burrows-Wheeler transform and extends its intervals
   backwards, one byte at a time.  Each round settles the next larger common
   prefix, up to ``length``; suffixes that are still together then begin with
   equal strings.
3. The ranges found are joined back to the documents and taken out.

Before each shuffle a task settles what it sees itself: a piece that fills many
documents leaves a task once, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from hotsketch.llm.components import stored
from hotsketch.llm.texts import flat_bytes, release_memory, slices
from hotsketch.llm.words import INVERSE, mix, powers, prefix_hashes, repeated, span_hashes

#: Length of the substrings whose smallest hash marks a piece.
SEED = 16
#: Corpus text behind what one group compares, and text of pieces that it sorts at once.
COMPARED_BYTES, SORTED_BYTES = 16 << 20, 1 << 20
#: Slices of text that go to the groups together.  The number of groups follows the
#: corpus, so a row for each slice and group would cost more than the work on it.
BUNDLED_SLICES = 8
#: Longest strings that can be told apart: hashes carry the position modulo 128.
LONGEST = 127 + SEED - 1
#: Never part of UTF-8 text: ends a piece.
END = 0xFF
KEY = ["doc_id", "mark"]


def pieces(flat: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text index, first byte (within the text), size and hash of every piece.

    Pieces of a text overlap by ``length`` - 1 bytes, so each string of
    ``length`` bytes lies in exactly one.
    """
    seed = min(SEED, length)
    count = len(flat) - seed + 1
    if count < length - seed + 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    prefix = prefix_hashes(flat)
    least = prefix[seed:] - prefix[:count]
    least *= powers(INVERSE, count)
    least = mix(least)
    # The low bits tell neighbours with equal hashes apart.
    least &= ~np.uint64(127)
    least |= np.arange(count, dtype=np.uint64) & np.uint64(127)
    width, wanted = 1, length - seed + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[: len(least) - step], least[step:]), width + step
    doc = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(least)]
    inside = np.ones(len(least), bool)
    for end in at[1:].tolist():
        inside[max(0, end - length + 1) : end] = False
    change = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(inside & np.append(True, change))
    last = np.flatnonzero(inside & np.append(change | ~inside[1:], True))
    return doc[first], first - at[doc[first]], last - first + length, mix(least[first] >> np.uint64(7))


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes, sorted by their first ``depth`` bytes, by doubling.

    Keys carry their position in the low bits, so that plain sorting orders the
    positions too; texts too long for that are sorted indirectly.
    """
    n = len(text)
    code = np.cumsum(np.bincount(text, minlength=256) > 0).astype(np.uint64)
    low, wide = np.uint64(n.bit_length()), np.uint64(int(code[-1]).bit_length())
    packed, position = 3 * int(low) <= 64, np.arange(n, dtype=np.uint64)
    known = min(depth, int((64 - int(low) * packed) // int(wide)))
    symbols = np.append(code[text], np.zeros(known, np.uint64))
    key = symbols[:n].copy()
    for k in range(1, known):
        key <<= wide
        key |= symbols[k : k + n]
    while True:
        if packed:
            key <<= low
            key |= position
            key.sort()
            order = (key & np.uint64((1 << int(low)) - 1)).astype(np.int64)
            ordered = key >> low
        else:
            order = np.argsort(key)
            ordered = key[order]
        if known >= depth:
            return order
        rank = np.zeros(n + depth, np.uint64)
        rank[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]), dtype=np.uint64)
        step = min(known, depth - known)
        key = rank[:n] << (low if packed else np.uint64(32))
        key |= rank[step : step + n]
        known += step


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in ``order``, whether it shares fewer than ``length``
    bytes with the one before it.

    Works on the Burrows-Wheeler transform alone.  Round v has the intervals of
    all strings of v bytes; extending them backwards by one byte splits
    neighbours whose common prefix is exactly v.  What is split stays split, so
    the later rounds look only at neighbours that are still together.
    """
    transform = text[order - 1]
    source = np.argsort(transform, kind="stable").astype(np.int32)
    begins = transform[source]
    split = np.append(True, begins[1:] != begins[:-1])
    place = np.flatnonzero(~split).astype(np.int32)
    after, before = source[place], source[place - 1]
    # Two neighbours that come from neighbours split where those do; others, where any between them do.
    close = after == before + 1
    near, near_after = place[close], after[close]
    place, after, before = place[~close], after[~close], before[~close]
    for _ in range(1, length):
        interval = np.cumsum(split, dtype=np.int32)
        apart, near_apart = interval[after] != interval[before], split[near_after]
        split[place[apart]] = True
        split[near[near_apart]] = True
        place, after, before = place[~apart], after[~apart], before[~apart]
        if 8 * np.count_nonzero(near_apart) > len(near):
            near, near_after = near[~near_apart], near_after[~near_apart]
    return split


def earlier_strings(distinct: pa.Array, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which parts of distinct pieces an earlier document holds.

    ``owner`` is the smallest document of each piece.  Returns piece, first byte
    and end of each part whose strings of ``length`` bytes all occur in a piece
    with a smaller owner.
    """
    if not len(distinct):
        return (np.zeros(0, np.int64),) * 3
    flat, at = flat_bytes_of(distinct)
    size = np.diff(at)
    text = np.full(len(flat) + len(size), END, np.uint8)
    begin = at[:-1] + np.arange(len(size))
    piece = np.repeat(np.arange(len(size)), size)
    text[np.arange(len(flat)) + piece] = flat
    order = suffix_order(text, length)
    group = np.cumsum(common_prefixes(text, order, length)) - 1
    of_piece = np.repeat(np.arange(len(size)), size + 1)[order]
    whole = order + length <= (begin + size)[of_piece]
    holder = np.where(whole, owner[of_piece], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(holder, np.flatnonzero(np.append(True, group[1:] != group[:-1])))
    found = np.zeros(len(text) + 1, bool)
    found[order[whole & (least[group] < holder)]] = True
    edge = np.flatnonzero(found[1:] != found[:-1]) + 1
    edge = np.append(0, edge) if found[0] else edge
    first, end = edge[::2], edge[1::2]
    of = np.searchsorted(begin, first, side="right") - 1
    return of, first - begin[of], end - begin[of] + length - 1


def flat_bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``flat_bytes`` for binary values."""
    values = values.cast(pa.large_binary())
    at = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2], np.uint8)[at[0] : at[-1]], at - at[0]


def packed(text: str) -> Column:
    """A text column compressed for a shuffle, to well under half its size."""

    @arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array([compress(t) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    return pack(F.col(text))


def unpacked(values: pa.Array) -> pa.Array:
    expand = zstandard.ZstdDecompressor().decompress
    return pa.array([expand(v) for v in values.to_pylist()], pa.binary()).cast(pa.string())


def squeezed(arrays: list[np.ndarray]) -> bytes:
    """Arrays of equal length as compressed bytes.  The first bytes of all
    numbers come first, then the second ones: neighbours are alike there."""
    planes = [x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes() for x in arrays]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def spread(data: bytes, types: tuple) -> list[np.ndarray]:
    """The arrays that ``squeezed`` has packed."""
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    widths = [np.dtype(t).itemsize for t in types]
    count, out, at = len(raw) // sum(widths), [], 0
    for kind, width in zip(types, widths, strict=True):
        out.append(np.ascontiguousarray(raw[at : at + width * count].reshape(width, count).T).view(kind).ravel())
        at += width * count
    return out


def groups(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def tidy(settle: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``settle``, followed by a release of the memory that it needed."""

    def run(table: pa.Table) -> pa.Table:
        made = settle(table)
        release_memory()
        return made

    return run


def bundled(made: Iterator[tuple], flag: str) -> Iterator[pa.RecordBatch]:
    """Rows for the groups, each with what several slices of text have for one of them.

    A slice is: ids and marks of its documents; shard, flag, document, first byte, size
    and hash of its pieces; and the pieces' text, or None."""

    def rows(waiting: list[tuple]) -> pa.RecordBatch:
        before = np.cumsum([0] + [len(w[0]) for w in waiting])
        ids, marks, shard, flags, doc, at, size, value = (np.concatenate(x) for x in list(zip(*waiting, strict=True))[:8])
        doc = doc + np.repeat(before[:-1], [len(w[4]) for w in waiting])
        texts = [t for w in waiting for t in w[8]] if waiting[0][8] is not None else None
        code = shard.astype(np.int64) * 2 + flags
        order = np.lexsort((doc, code))
        cuts = [*groups(code[order]).tolist(), len(order)]
        out: dict[str, list] = {"shard": [], flag: [], "documents": [], "pieces": []} | ({} if texts is None else {"text": []})
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            chosen = order[a:b]
            head = groups(doc[chosen])
            present, index = doc[chosen[head]], np.repeat(np.arange(len(head), dtype=np.int32), np.diff(np.append(head, b - a)))
            row = [int(shard[chosen[0]]), bool(flags[chosen[0]]), squeezed([ids[present], marks[present]]), squeezed([index, at[chosen], size[chosen], value[chosen]])]
            if texts is not None:
                row.append(zstandard.ZstdCompressor(level=1).compress(b"".join([texts[i] for i in chosen.tolist()])))
            for column, x in zip(out.values(), row, strict=True):
                column.append(x)
        kinds = (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_pydict({k: pa.array(v, kind) for (k, v), kind in zip(out.items(), kinds, strict=False)})

    waiting = []
    for part in made:
        waiting.append(part)
        if len(waiting) == BUNDLED_SLICES:
            yield rows(waiting)
            waiting = []
    if waiting:
        yield rows(waiting)


def candidate_hashes(docs: DataFrame, length: int, shards: int) -> DataFrame:
    """Pieces by shard of their hash, many to a row.

    A hash that one task sees in several documents is settled: its pieces go out
    as ``known``, to any shard, and two witnesses (``at`` -1) tell the hash's own
    shard.
    """

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        turn = 0
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                ids, marks = (part.column(c).to_numpy() for c in KEY)
                doc, at, size, value = pieces(*flat_bytes(part.column("text")), length)
                if not len(doc):
                    continue
                order = np.lexsort((ids[doc], value))
                doc, at, size, value = doc[order], at[order], size[order], value[order]
                begin = groups(value)
                end = np.append(begin[1:], len(value)) - 1
                shared = ids[doc[begin]] < ids[doc[end]]
                known = np.repeat(shared, end - begin + 1)
                witness = np.concatenate([begin[shared], end[shared]])
                chosen = np.concatenate([np.arange(len(doc)), witness])
                place = at[chosen].astype(np.int32)
                place[len(doc) :] = -1
                known = np.append(known, np.zeros(len(witness), bool))
                turn += 1
                shard = np.where(known, turn % shards, (value[chosen] % np.uint64(shards)).astype(np.int64))
                short = (value[chosen] >> np.uint64(32)).astype(np.uint32)
                yield ids, marks, shard, known, doc[chosen], place, size[chosen].astype(np.int16), short, None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return bundled(made(batches), "known")

    return docs.select(*KEY, "text").mapInArrow(run, "shard int, known boolean, documents binary, pieces binary")


DOCUMENT, PIECE, RANGE = (np.int64, np.int32), (np.int32, np.int32, np.int16, np.uint32), (np.int32, np.int32, np.int32, np.uint32)


def collected(documents: pa.Array, packed_pieces: pa.Array, types: tuple = PIECE) -> tuple[np.ndarray, ...]:
    """Ids and marks of all documents, and for all pieces the number of their
    document in these, first byte, size and hash."""
    owners = [spread(d, DOCUMENT) for d in documents.to_pylist()]
    own = [spread(p, types) for p in packed_pieces.to_pylist()]
    before = np.cumsum([0] + [len(o[0]) for o in owners])
    doc = np.concatenate([p[0] + np.int32(n) for p, n in zip(own, before, strict=False)])
    return (*(np.concatenate(x) for x in zip(*owners, strict=True)), doc, *(np.concatenate(x) for x in list(zip(*own, strict=True))[1:]))


def shared_pieces(candidates: DataFrame, length: int) -> DataFrame:
    """The pieces whose hash occurs in two documents: ``doc_id``, ``mark`` and
    ``piece``, the hash, first byte and size in one number."""

    def settle(table: pa.Table) -> pa.Table:
        kept = []
        for known in (True, False):
            rows = table.filter(pc.equal(table.column("known"), known)).combine_chunks()
            if not rows.num_rows:
                continue
            ids, marks, doc, at, size, value = collected(rows.column("documents"), rows.column("pieces"))
            if not known:
                # Sorted together with their positions, which is faster than sorting indirectly.
                key = value.astype(np.uint64) << np.uint64(32) | np.arange(len(value), dtype=np.uint64)
                key.sort()
                order = key.astype(np.uint32)
                begin = groups(key >> np.uint64(32))
                ordered = ids[doc[order]]
                two = np.minimum.reduceat(ordered, begin) < np.maximum.reduceat(ordered, begin)
                keep = order[np.repeat(two, np.diff(np.append(begin, len(order))))]
                keep = keep[at[keep] >= 0]
                doc, at, size, value = doc[keep], at[keep], size[keep], value[keep]
            kept.append((ids[doc], marks[doc], at, size, value))
        if not kept:
            kept = [tuple(np.zeros(0, np.int64) for _ in range(5))]
        ids, marks, at, size, value = (np.concatenate(x) for x in zip(*kept, strict=True))
        # 24 bits of the hash, 32 of the position and 8 of the size beyond the least one.
        packed_piece = (value.astype(np.int64) >> 8) << 40 | at.astype(np.int64) << 8 | (size.astype(np.int64) - length)
        return pa.Table.from_arrays([pa.array(ids, pa.int64()), pa.array(marks, pa.int32()), pa.array(packed_piece)], [*KEY, "piece"])

    return candidates.groupBy("shard").applyInArrow(tidy(settle), "doc_id long, mark int, piece long")


def cut_pieces(docs: DataFrame, shared: DataFrame, length: int, shards: int) -> DataFrame:
    """The text of shared pieces by shard of their hash, many to a row.

    Where a task sees a piece in several documents, all but the smallest lose it
    at once: those ranges (``at``, ``size``) go out without text, as ``settled``.
    """
    every = shared.groupBy(*KEY).agg(F.collect_list("piece").alias("pieces"))

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        turn = 0
        for batch in batches:
            # The text is packed here and takes about three times the room.
            for part in slices(batch, "text", 1 << 19):
                flat, begin = flat_bytes(unpacked(part.column("text")))
                piece = part.column("pieces").flatten().to_numpy()
                at, size, value = (piece >> 8 & 0xFFFFFFFF).astype(np.int32), ((piece & 0xFF) + length).astype(np.int32), (piece >> 40 & 0xFFFFFF).astype(np.uint32)
                doc = np.repeat(np.arange(part.num_rows), part.column("pieces").value_lengths().to_numpy())
                ids, marks = (part.column(c).to_numpy() for c in KEY)
                start = begin[doc] + at
                # Equal hashes of equal length: the same piece.
                same = span_hashes(prefix_hashes(flat), start, start + size)
                order = np.lexsort((ids[doc], same))
                first = groups(same[order])
                least = np.empty(len(doc), np.int64)
                least[order] = np.repeat(ids[doc][order[first]], np.diff(np.append(first, len(order))))
                lead = np.flatnonzero(ids[doc] == least)
                # Ranges of one document that touch become one.
                rest = np.flatnonzero(ids[doc] != least)
                rest = rest[np.argsort(start[rest])]
                low, high = start[rest], (start + size)[rest]
                head = np.flatnonzero(np.append(True, (doc[rest][1:] != doc[rest][:-1]) | (low[1:] > high[:-1]))) if len(rest) else rest
                size[rest[head]] = high[np.append(head[1:], len(rest)) - 1] - low[head] if len(rest) else 0
                chosen, turn = np.concatenate([lead, rest[head]]), turn + 1
                settled = np.arange(len(chosen)) >= len(lead)
                shard = np.where(settled, turn % shards, value[chosen] % np.uint32(shards))
                body = flat.tobytes()
                texts = [body[x:y] for x, y in zip(start[lead].tolist(), (start + size)[lead].tolist(), strict=True)] + [b""] * len(head)
                yield ids, marks, shard, settled, doc[chosen], at[chosen], size[chosen], value[chosen], texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return bundled(made(batches), "settled")

    joined = docs.withColumn("text", packed("text")).join(every, KEY).select(*KEY, "text", "pieces")
    return joined.mapInArrow(run, "shard int, settled boolean, documents binary, pieces binary, text binary")


def with_repeats(distinct: pa.Array, length: int) -> np.ndarray:
    """The pieces that hold a string of ``length`` bytes found twice among all of them.
    Hashes choose them, so one piece too many may come, but none is left out."""
    flat, at = flat_bytes_of(distinct)
    count = np.diff(at) - length + 1
    start = np.arange(count.sum()) + np.repeat(at[:-1] - (np.cumsum(count) - count), count)
    piece = np.repeat(np.arange(len(count)), count)
    return np.unique(piece[repeated(span_hashes(prefix_hashes(flat), start, start + length))])


def earlier_in_parts(distinct: pa.Array, owner: np.ndarray, hashed: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``earlier_strings`` over as many parts as the text needs.  Equal strings lie in
    pieces of equal hash, so each hash goes to one part whole.  Pieces come in order."""
    size = pc.binary_length(distinct).to_numpy()
    # A hash that only one piece has leaves nothing to compare.
    several = np.flatnonzero(repeated(hashed))
    several = several[np.argsort(hashed[several], kind="stable")]
    begin = groups(hashed[several])
    before = np.append(0, np.cumsum(size[several]))[begin]
    cuts = [*begin[groups(before // SORTED_BYTES)].tolist(), len(several)]
    found = [(np.zeros(0, np.int64),) * 3]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        chosen = np.sort(several[a:b])
        # Most pieces share a seed with others, but no whole string.
        chosen = chosen[with_repeats(distinct.take(pa.array(chosen)), length)]
        of, first, end = earlier_strings(distinct.take(pa.array(chosen)), owner[chosen], length)
        found.append((chosen[of], first, end))
    of, first, end = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(of, kind="stable")
    return of[order], first[order], end[order]


def earlier_ranges(cut: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``mark``, ``at``, ``end``: the byte ranges to remove."""

    def settle(table: pa.Table) -> pa.Table:
        ranges = []
        for settled in (True, False):
            rows = table.filter(pc.equal(table.column("settled"), settled)).combine_chunks()
            if not rows.num_rows:
                continue
            ids, marks, doc, at, size, value = collected(rows.column("documents"), rows.column("pieces"), RANGE)
            ids, marks, at = ids[doc], marks[doc], at.astype(np.int64)
            if settled:
                ranges.append((ids, marks, at, at + size))
                continue
            text = b"".join(map(zstandard.ZstdDecompressor().decompress, rows.column("text").to_pylist()))
            ends = pa.array(np.append(0, np.cumsum(size, dtype=np.int64)))
            coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, ends.buffers()[1], pa.py_buffer(text)]).dictionary_encode()
            piece = coded.indices.to_numpy()
            owner = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
            np.minimum.at(owner, piece, ids)
            hashed = np.empty(len(owner), np.uint32)
            hashed[piece] = value
            distinct = coded.dictionary
            del text, coded
            of, first, end = earlier_in_parts(distinct, owner, hashed, length)
            later = ids > owner[piece]
            ranges.append((ids[later], marks[later], at[later], (at + size)[later]))
            # The first holder of a piece loses the parts that other pieces hold earlier.
            mine = np.flatnonzero(~later)
            begin = np.searchsorted(of, np.arange(len(owner) + 1))
            count = np.diff(begin)[piece[mine]]
            row = np.repeat(mine, count)
            part = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + begin[piece[row]]
            ranges.append((ids[row], marks[row], at[row] + first[part], at[row] + end[part]))
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
        return pa.Table.from_arrays([pa.array(np.concatenate(x), t) for x, t in zip(zip(*ranges, strict=True), kinds, strict=True)], [*KEY, "at", "end"])

    return cut.groupBy("shard").applyInArrow(tidy(settle), "doc_id long, mark int, at int, end int")


def without(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The bytes outside all ranges, and the number of runs removed."""
    kept, done, runs = [], 0, 0
    for a, b in sorted(ranges):
        if a > done or not runs:
            kept.append(text[done:a])
            runs += 1
        done = max(done, b)
    return b"".join(kept) + text[done:], runs


def cut_out(text: str, ranges: str) -> Column:
    """``n_bytes`` of packed texts, and ``kept`` and ``n_spans`` without their byte
    ranges; null ranges leave a text whole."""

    @arrow_udf("struct<n_bytes:long,kept:binary,n_spans:long>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        pairs = zip(unpacked(texts).cast(pa.binary()).to_pylist(), found, strict=True)
        made = [(len(t), *(without(t, [(r["at"], r["end"]) for r in f.as_py()]) if f.is_valid else (t, 0))) for t, f in pairs]
        sizes, kept, spans = zip(*made, strict=True) if made else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, pa.int64())], ["n_bytes", "kept", "n_spans"])

    return cut(F.col(text), F.col(ranges))


def whole_characters(column: str) -> Column:
    """Bytes as text, without characters that a cut has left incomplete."""

    @arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        return pa.array([v if v is None else v.decode(errors="ignore") for v in values.to_pylist()], pa.string())

    return decode(F.col(column))


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every document without the passages that documents of smaller ids hold.

    Returns ``doc_id``, ``kept`` (the remaining bytes; a cut can fall inside a
    character), ``n_bytes``, ``n_removed``, ``n_spans``, and the columns named in
    ``carry`` as fields of ``rest``.  A null text is empty.  Rows with the same id
    never take from each other; rows without an id stay whole and take nothing
    from others.
    """
    if not SEED <= length <= LONGEST:
        raise ValueError(f"length must be from {SEED} to {LONGEST} bytes, not {length}")
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rest = [F.struct(*[F.col(f"`{c}`") for c in carry]).alias("rest")] if carry else []
    # Rows that share an id are told apart by a hash of their text.
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.hash(body).alias("mark"), body.alias("text"), *rest)
    known = docs.where("doc_id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // COMPARED_BYTES + 1
    shared = shared_pieces(candidate_hashes(known, length, shards), length)
    ranges = earlier_ranges(cut_pieces(known, shared, length, shards), length)
    ranges = stored(ranges.groupBy(*KEY).agg(F.collect_list(F.struct("at", "end")).alias("ranges")), "passages")
    cut = docs.withColumn("text", packed("text")).join(ranges, KEY, "left").withColumn("cut", cut_out("text", "ranges"))
    removed = F.col("cut.n_bytes") - F.octet_length("cut.kept")
    return cut.select("doc_id", "cut.kept", "cut.n_bytes", removed.alias("n_removed"), "cut.n_spans", *(["rest"] if carry else []))

"""Near-duplicates by SimHash fingerprints, searched with BK-trees.

Two fingerprints that differ in at most ``distance`` bits agree on some of the
blocks into which their bits are cut.  Fingerprints are therefore sharded by
each choice of blocks that a pair must share, and every shard builds a BK-tree:
a node's children are keyed by their Hamming distance to it, and a search
follows only the edges within the radius.  Shards are dealt to tasks rather than
broadcast whole, because all trees together grow with the corpus.

Equal fingerprints are one node, and a shard reports a spanning forest of its
links, so groups of copies never become pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotsketch.llm.components import connected_components, stored
from hotsketch.llm.texts import map_texts

#: Fingerprints that one tree holds; larger shards are cut into tiles.
TILE = 2048


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """SimHash of the word shingles of a text as a signed 64-bit integer.

    Latin capitals count as small letters, and repeated shingles count again.  A
    text of fewer words is one shingle; one without words has the fingerprint 0.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), list(itertools.accumulate(len(w) + 1 for w in words))
    spans = zip([0, *ends], [e - 1 for e in ends[min(shingle, len(words)) - 1 :]], strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``; ``bits``, the fingerprint of every text as a long; and ``mark``,
    the XXH64 of the whole text.  Null texts count as empty."""
    import xxhash

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        raw = texts.cast(pa.binary()).to_pylist()
        marks = np.array([xxhash.xxh64_intdigest(t, 42) for t in raw], np.uint64).view(np.int64)
        return {"bits": pa.array([fingerprint(t, shingle) for t in raw], pa.int64()), "mark": pa.array(marks)}

    return map_texts(docs, doc_id, text, compute, "bits long, mark long")


class BKTree:
    """Numbers by Hamming distance."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, value: int) -> None:
        node = self.root
        if node is None:
            self.root = [value, {}]
        while node is not None:
            distance = (node[0] ^ value).bit_count()
            if not distance:
                return
            after = node[1].get(distance)
            if after is None:
                node[1][distance] = [value, {}]
            node = after

    def search(self, value: int, radius: int) -> list[int]:
        """All numbers within ``radius`` bits."""
        found, todo = [], [self.root] if self.root else []
        while todo:
            node, children = todo.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            if children:
                todo += [c for d, c in children.items() if -radius <= d - distance <= radius]
        return found


def forest(tree_side: list[int], query_side: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``radius`` of each other: each query
    is searched among the tree's values, or, without queries, each value among
    those before it.  Links inside a connected part are left out."""
    tree, parent, links = BKTree(), {}, []

    def top(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    def link(value: int) -> None:
        for other in tree.search(value, radius):
            a, b = top(value), top(other)
            if a != b:
                parent[b] = a
                links.append((value, other))

    for value in tree_side:
        if not query_side:
            link(value)
        tree.add(value)
    for value in query_side:
        link(value)
    return links


def blocks_for(count: int, distance: int) -> int:
    """The fewest blocks that leave shards of some dozens of random fingerprints."""
    blocks = distance + 1
    while blocks < 2 * distance and count >> (64 * (blocks - distance) // blocks) > 64:
        blocks += 1
    return blocks


def shard_keys(bits: Column, blocks: int, distance: int) -> Column:
    """One key for each choice of blocks that a pair within ``distance`` can agree on."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(edges)]
    keys = []
    for number, chosen in enumerate(itertools.combinations(masks, blocks - distance)):
        mask = sum(chosen)
        keys.append(F.struct(F.lit(number).alias("choice"), bits.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("value")))
    return F.array(*keys)


def similar_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``bits``) that
    connect every pair of at most ``distance`` differing bits."""
    sharded = distinct.select("bits", F.explode(shard_keys(F.col("bits"), blocks_for(distinct.count(), distance), distance)).alias("key"))
    sharded = sharded.select("bits", "key.choice", "key.value")
    # A shard of more than one tile meets itself tile by tile: (i, j) holds the tree of i and the queries of j.
    tiles = sharded.groupBy("choice", "value").count().where(F.col("count") > 1)
    tiles = tiles.select("choice", "value", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("bits"), F.col("tiles")).cast("int")
    dealt = sharded.join(tiles, ["choice", "value"]).withColumn("own", own)
    meet = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    dealt = dealt.select("choice", "value", "bits", "own", meet)
    dealt = dealt.select("choice", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).alias("query"), "bits")
    shard = ["choice", "value", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, sides, links = None, ([], []), []
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in shard), strict=True)
            for key, query, bits in zip(keys, batch.column("query").to_pylist(), batch.column("bits").to_pylist(), strict=True):
                if key != open_key:
                    links += forest(*sides, distance)
                    open_key, sides = key, ([], [])
                sides[query].append(bits & MASK)
            if links:
                yield as_links(links)
                links = []
        yield as_links(links + forest(*sides, distance))

    return dealt.repartition(*shard).sortWithinPartitions(*shard).mapInArrow(run, "a long, b long").distinct()


MASK = (1 << 64) - 1


def as_links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    table = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(table[:, 0].copy()), pa.array(table[:, 1].copy())], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near-duplicates of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id``
    (the smallest id that links of at most ``distance`` bits lead to), ``mark``,
    a hash of the text that tells apart rows with the same id, and ``component``,
    which tells apart groups whose smallest id is the same.  Texts without words
    share the fingerprint 0.  Repeated rows stay, in one group; rows without an id
    link others and come back with their group, but never name one.
    """
    marked = stored(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    nodes = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprint-groups")
    joined = connected_components(similar_links(nodes.select("bits"), distance))
    nodes = nodes.join(joined, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("component", "bits").alias("component"))
    names = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = nodes.select("bits", "component").join(names, "component")
    return marked.join(groups, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "mark", "component")


def first_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and any others) without
    near-duplicates: each group keeps the document of the smallest id.  Rows that
    repeat it count once; rows with its id but another text belong to the group of
    that text, and rows without an id all stay."""
    groups = near_duplicates(docs.where("doc_id is not null"), shingle, distance)
    first = groups.where("doc_id = component_id").groupBy("component", "doc_id").agg(F.min("mark").alias("mark"))
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("mark"), F.struct("*").alias("row"))
    kept = rows.join(first, ["doc_id", "mark"], "left_semi").dropDuplicates(["doc_id", "mark"])
    return kept.select("row.*").union(docs.where("doc_id is null"))

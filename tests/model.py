"""Plain-Python models of the sketch method, used as brute-force references."""

from __future__ import annotations

import hashlib
import re


def murmur3_32(data: bytes, seed: int) -> int:
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed & mask
    n = len(data)
    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[n - n % 4 :]
    if tail:
        k = int.from_bytes(tail, "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def cols(key: str, width: int, depth: int) -> list[int]:
    b = key.encode("utf-8")
    return [murmur3_32(b, r) % width for r in range(depth)]


def shard(event_id: int, shards: int) -> int:
    return int(hashlib.md5(f"shard:{event_id}".encode()).hexdigest()[:8], 16) % shards


def clean(raw):
    if raw is None:
        return None
    s = re.sub(r"\|+$", "", raw)
    s = s.split("|")[-1]
    s = re.sub(r"([A-Z])(?=[A-Z][a-z])", r"\1 ", s)
    s = s.replace("&", " & ").replace(",", ", ")
    return re.sub(r"(?<=[a-z])(?=[A-Z])", " ", s)


class SequentialShard:
    """One worker: a sketch updated row by row and a bounded candidate list
    that evicts the smallest (estimate, key) pair."""

    def __init__(self, width, depth, k):
        self.width, self.depth, self.k = width, depth, k
        self.cells = [[0] * width for _ in range(depth)]
        self.cand: dict[str, int] = {}

    def update(self, key):
        est = None
        for r, c in enumerate(cols(key, self.width, self.depth)):
            self.cells[r][c] += 1
            est = self.cells[r][c] if est is None else min(est, self.cells[r][c])
        self.cand[key] = est
        if len(self.cand) > self.k:
            worst = min(self.cand.items(), key=lambda kv: (kv[1], kv[0].encode()))
            del self.cand[worst[0]]
        return est


def heavy_hitters(rows, width, depth, shards, k):
    """rows: iterable of (group, order_tuple, event_id, key) -> {group: [(rank, key, est)]}."""
    by_group: dict = {}
    for group, order, eid, key in sorted(rows, key=lambda r: (r[0], r[1])):
        if key is None:
            continue
        g = by_group.setdefault(group, {})
        s = shard(eid, shards)
        g.setdefault(s, SequentialShard(width, depth, k)).update(key)
    out = {}
    for group, sh in by_group.items():
        merged = [[sum(x.cells[r][c] for x in sh.values()) for c in range(width)] for r in range(depth)]
        pooled = {key for x in sh.values() for key in x.cand}
        ests = {key: min(merged[r][c] for r, c in enumerate(cols(key, width, depth))) for key in pooled}
        ranked = sorted(ests.items(), key=lambda kv: (kv[1], kv[0].encode()), reverse=True)
        out[group] = [(i + 1, key, est) for i, (key, est) in enumerate(ranked)]
    return out

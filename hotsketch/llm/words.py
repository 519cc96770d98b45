"""Words and rolling hashes over flat UTF-8 bytes, for whole batches at once.

Words are runs of bytes other than space and the controls 9 to 13.  Hashes are
polynomials modulo 2**64; equal strings always have equal hashes, and 64 bits
tell apart the strings of one text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
STEP = np.uint64(0xD6E8FEB86659FD93)

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0 ... base**(count - 1), kept between calls up to 16 million."""
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        known = np.full(1 << max(12, (count - 1).bit_length()), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if count <= 1 << 24:
            _powers[int(base)] = known
    return known[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * STEP
    return x ^ (x >> np.uint64(29))


def prefix_hashes(flat: np.ndarray) -> np.ndarray:
    """Running hash before each byte, n + 1 values, for ``span_hashes``."""
    out = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(flat)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range; it depends on the bytes alone."""
    return mix((prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts])


@dataclass
class Words:
    """Byte ranges of words, and the text each belongs to."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray


def find_words(flat: np.ndarray, at: np.ndarray) -> Words:
    """All words of the texts between the offsets ``at``; none spans two texts."""
    inside = (flat != 32) & ((flat < 9) | (flat > 13))
    before, after = np.zeros(len(flat), bool), np.zeros(len(flat), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = at[(at > 0) & (at < len(flat))]
    before[edges], after[edges - 1] = False, False
    start = np.flatnonzero(inside & ~before)
    return Words(start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(at, start, side="right") - 1)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` consecutive word hashes."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * BASE + hashes[k : k + count]
    return total


def covered_by_repeats(hashes: np.ndarray, doc: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that its text holds twice or more."""
    windows = window_hashes(hashes, size)
    same = doc[: len(windows)] == doc[size - 1 : size - 1 + len(windows)]
    begin = np.flatnonzero(same)
    begin = begin[repeated(mix(windows[begin] + doc[begin].astype(np.uint64) * STEP))]
    depth = np.zeros(len(hashes) + 1, np.int64)
    depth[begin] += 1
    depth -= np.bincount(begin + size, minlength=len(depth))
    return np.cumsum(depth[:-1]) > 0

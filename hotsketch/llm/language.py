"""Language identification by rank-order profiles.

A profile lists the most frequent character sequences (one to three letters,
with word edges) of a language.  A document's own list is compared with each
profile: the distance adds up how far out of place each sequence is, and a
sequence that the profile lacks counts as far as can be.  The nearest profile
names the language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotsketch.llm.texts import map_texts, slices

#: Sequences in a profile and in a document's list.
PROFILE_SIZE = 400
EDGE = 1
UNKNOWN = "und"


@functools.cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def character_sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and code of every sequence of one to three letters or edges.
    A code holds three characters of 21 bits, the first lowest."""
    # Every text begins with an edge of its own; the next text's edge ends it.
    joined = "\n".join(["", *pc.utf8_lower(texts).to_pylist(), ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = pc.utf8_length(pc.utf8_lower(texts)).to_numpy(zero_copy_only=False)
    doc = np.append(np.repeat(np.arange(len(texts)), lengths + 1), len(texts) - 1)
    code = np.where(letters()[points], points, EDGE).astype(np.int64)
    first, second, third = code[:-2], code[1:-1], code[2:]
    pair = first | second << 21
    keep = [code != EDGE, (first != EDGE) | (second != EDGE), second != EDGE]
    values = [code, pair, pair | third << 42]
    owners = [doc, doc[:-2], doc[:-2]]
    return np.concatenate([o[k] for o, k in zip(owners, keep, strict=True)]), np.concatenate([v[k] for v, k in zip(values, keep, strict=True)])


def sequence_counts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each sequence occurs in each language: ``lang``, ``code``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, list] = {}
            for part in slices(batch, "text"):
                names = part.column("lang").dictionary_encode()
                owner, code = character_sequences(part.column("text"))
                owner = names.indices.to_numpy(zero_copy_only=False)[owner]
                for k, name in enumerate(names.dictionary.to_pylist()):
                    seen.setdefault(name, []).append(np.unique(code[owner == k], return_counts=True))
            for name, counted in seen.items():
                codes, counts = (np.concatenate(x) for x in zip(*counted, strict=True))
                found, place = np.unique(codes, return_inverse=True)
                n = np.bincount(place, counts, len(found)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(found), pa.string()), "code": found, "n": n})

    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    return known.select(F.col(text).alias("text"), F.col(lang).alias("lang")).mapInArrow(run, "lang string, code long, n long")


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The most frequent sequences of each language, most frequent first,
    counted over all rows that have a text and a language."""
    total = sequence_counts(docs, text, lang).groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    rows = total.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for r in rows:
        profiles.setdefault(r["lang"], []).append(r["code"])
    return {name: np.array(codes, np.int64) for name, codes in profiles.items()}


def out_of_place(texts: pa.Array, profiles: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distance of every text to every profile, from 0 (same order) to 1
    (nothing in common), and the length of each text's own list."""
    known = np.unique(np.concatenate([*profiles.values(), np.zeros(1, np.int64)]))
    places = np.full((len(profiles), len(known) + 1), PROFILE_SIZE, np.int64)
    for row, codes in zip(places, profiles.values(), strict=True):
        row[np.searchsorted(known, codes)] = np.arange(len(codes))
    owner, code = character_sequences(texts)
    # Sequences outside all profiles only take up places, so a short hash tells them apart.
    at = np.minimum(np.searchsorted(known, code), len(known) - 1)
    inside = known[at] == code
    spread = (code.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24)
    key = np.where(inside, at.astype(np.uint64), spread | np.uint64(1 << 39)) | owner.astype(np.uint64) << np.uint64(40)
    key, count = np.unique(key, return_counts=True)
    owner = key >> np.uint64(40)
    at = np.where(key & np.uint64(1 << 39), len(known), key & np.uint64((1 << 39) - 1))
    order = np.sort(owner << np.uint64(40) | np.uint64(2**24 - 1) - np.minimum(count, 2**24 - 1).astype(np.uint64) << np.uint64(16) | at)
    owner, at = (order >> np.uint64(40)).astype(np.int64), (order & np.uint64(0xFFFF)).astype(np.int64)
    begins = np.searchsorted(owner, np.arange(len(texts)))
    place = np.arange(len(owner)) - begins[owner]
    top = place < PROFILE_SIZE
    owner, at, place = owner[top], at[top], place[top]
    size = np.bincount(owner, minlength=len(texts))
    moved = [np.bincount(owner, np.where(row[at] < PROFILE_SIZE, np.abs(row[at] - place), PROFILE_SIZE), len(texts)) for row in places]
    return np.stack(moved, 1) / (PROFILE_SIZE * np.maximum(size, 1))[:, None], size


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every text.

    The score is the nearest profile's share of the nearness to it and to the
    runner-up, 0 to 1.  A text that is null or has no letter, or any text if no
    profile was learned, is ``und`` with score 0.  Equal distances go to the
    name that sorts first.
    """
    profiles = {name: profiles[name] for name in sorted(profiles)}
    names = np.array([*profiles, UNKNOWN], object)

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        if not profiles:
            return {"lang_pred": pa.array([UNKNOWN] * len(texts), pa.string()), "score": pa.array(np.zeros(len(texts)))}
        distance, size = out_of_place(texts, profiles)
        best = np.where(size > 0, np.argmin(distance, 1), len(profiles))
        near = np.sort(1 - distance, 1)[:, ::-1]
        rival = near[:, 1] if len(profiles) > 1 else 0
        score = np.where((size > 0) & (near[:, 0] > 0), near[:, 0] / np.maximum(near[:, 0] + rival, 1e-9), 0)
        return {"lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score)}

    return map_texts(docs, doc_id, text, compute, "lang_pred string, score double")

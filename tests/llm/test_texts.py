"""Byte-pair encoding, packing, repetition, personal data and language, each
against a plain version of the same rule.  All texts are made up for the tests."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from hotsketch.llm import bpe, language, packing, pii, repetition

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "a" * 70_000), (5, "zwei  Räume\n\nnaïve 😀😀 漢字\x00 end "), (5, "same id"), (6, "same id"), (6, "same id"), (None, "no id")]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows, with columns named like those that operators make."""
    rows = [(i, t, 1, "x", 0.5) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int, kept string, score double")


def codec(name):
    return bpe.ByteBPE(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_ids_equal_both_libraries_and_decode_exactly():
    ranks, json_file = codec("byte_bpe_50k.tiktoken"), codec("byte_bpe_50k.json")
    pick, parts = random.Random(1), [*" \n\t  \r\x1c\x85\xa0　ab'sZé漢😀1²Ⅷ.!_-\x00", "'ll", " the", "\n\n", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 12)))
        ids = ranks.encode_whole(text).tolist()
        assert np.frombuffer(ranks.encode(text), "<u4").tolist() == ids == np.frombuffer(json_file.encode(text), "<u4").tolist()
        assert ranks.decode(ids) == text.encode()


def test_encode_odd_texts(odd):
    vocabulary = codec("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_texts(odd, vocabulary)
    rows = encoded.withColumn("back", bpe.decode_ids(vocabulary, "ids")).collect()
    assert sorted(bytes(r.back) for r in rows) == sorted((t or "").encode() for _, t in ODD)
    split = next(r for r in rows if b"\xf0\x9f" in bytes(r.back))
    text = bytes(split.back).decode()
    assert len(split.starts) == len(split.ids) and split.starts == sorted(split.starts)
    at = split.starts[next(i for i, t in enumerate(split.ids) if vocabulary.decode([t]).endswith(b"naive"[:2]) and split.starts[i] > 10)]
    assert text[at] in " n"


def test_packing_places_every_token_once(spark, odd):
    vocabulary = codec("byte_bpe_50k.json")
    rows = packing.pack_documents(odd, vocabulary, capacity=64).collect()
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(len(vocabulary.encode_whole(t or "")) + 1 for _, t in ODD)
    assert sum(r.length for r in rows) == total
    assert len(sequences) <= total // 64 + 2
    ids = np.append(vocabulary.encode_whole(ODD[3][1]), 2).astype("<u4")
    for r in (r for r in rows if r.doc_id == 4):
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        assert r.length == 64 or r.piece == 0
    assert packing.pack_documents(odd.limit(0), vocabulary).count() == 0


def test_best_fit_needs_few_sequences():
    pick = random.Random(3)
    counts = collections.Counter(pick.randint(1, 100) for _ in range(5000))
    placed = packing.best_fit(counts, 100)
    assert collections.Counter({n: sum(e - a for k, a, e, *_ in placed if k == n) for n in counts}) == counts
    used = max(first + -(-(end - begin) // side) for _, begin, end, first, side, _ in placed)
    assert used <= 1.02 * sum(n * c for n, c in counts.items()) / 100 + 1


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search("[^\x20\x09-\x0d]", line):
            lines += line in seen
            seen.add(line)
    windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), lines, len(covered)


def test_repetition_equals_plain_counts(spark, odd):
    pick = random.Random(2)
    texts = ["".join(pick.choice(["a", "b ", "é ", "\n", "c d\n", "# "]) for _ in range(pick.randint(0, 200))) for _ in range(300)]
    table = odd.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    got = sorted(tuple(r)[1:6] for r in repetition.repetition(table).collect())
    assert got == sorted(plain_counts(t) for t in [*texts, *((t or "") for _, t in ODD)])


def test_repetition_keeps_prose_and_drops_repeats(spark):
    prose = " ".join(f"word{i}" for i in range(100))
    rows = [(1, prose), (2, "again and again it goes round\n" * 20), (3, "too short")]
    kept = {r.doc_id: r.kept for r in repetition.repetition(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: True, 2: False, 3: False}


def said_twice(length, phrases):
    """1,000 different words of equal length, but for ``phrases`` of ``length`` words that return once."""
    words = [f"word{i:04}" for i in range(1000)]
    for k in range(phrases):
        at = k * (length + 1)
        words[500 + at : 500 + at + length] = words[at : at + length]
    return " ".join(words)


def test_each_window_length_rejects_repeats_of_its_own(spark):
    repetitive, clean = {5: 34, 6: 24, 8: 16, 10: 11}, {5: 28, 6: 22, 8: 14, 10: 9}
    rows = [(n, said_twice(n, k)) for n, k in repetitive.items()] + [(-n, said_twice(n, k)) for n, k in clean.items()]
    found = {r.doc_id: r for r in repetition.repetition(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for n in repetition.WINDOW_LIMITS:
        over = [m for m, limit in repetition.WINDOW_LIMITS.items() if found[n][f"repeat_share_{m}"] > limit]
        assert over == [n] and not found[n].base_failed and not found[n].kept and found[-n].kept


def plain_spans(text):
    found = [("email", m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m.start(), m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer("[0-9]([ -]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()]
        check = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        found += [("card", m.start(), m.end())] * (12 <= len(digits) <= 19 and check % 10 == 0)
    found += [("phone", m.start(), m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], pii.KINDS.index(s[0])))


def test_anchors_find_what_patterns_find():
    pick = random.Random(4)
    for _ in range(20_000):
        text = "".join(pick.choice("0123456789  ..-+@@ab()%_é") for _ in range(pick.randint(0, 40)))
        assert [s for s in pii.find_spans(text) if s[0] in pii.KINDS[:4]] == plain_spans(text)


def test_accounts_logins_and_masking(spark, odd):
    # An invented account number with valid check digits, and an invented login.
    text = "IBAN: DE89 3704 0044 0532 0130 00, see https://ann:pw1@host/ or ann@host.example"
    assert [k for k, *_ in pii.find_spans(text)] == ["account", "login", "email"]
    assert pii.mask_spans("IBAN DE00 3704 0044 0532 0130 00 stays") == "IBAN DE00 3704 0044 0532 0130 00 stays"
    assert pii.mask_spans("write ann@host.example now") == "write [EMAIL] now"
    assert odd.select(pii.masked("text").alias("t")).where("t is null").count() == 1
    assert pii.find_personal_data(odd).where("size(spans) > 0").count() == 0


def test_language_of_odd_and_held_out_texts(spark, small, odd):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    profiles = language.learn_profiles(docs.where("doc_id % 2 = 0"))
    found = language.identify(docs.where("doc_id % 2 = 1 and length(text) > 100"), profiles)
    right = found.join(docs, "doc_id").agg({"doc_id": "count"}).first()[0]
    hits = found.join(docs, "doc_id").where("lang = lang_pred").count()
    assert hits >= 0.95 * right
    rows = {(r.doc_id, r.lang_pred == "und") for r in language.identify(odd, profiles).collect()}
    assert {(1, True), (2, True), (3, True), (4, False)} <= rows
    assert language.identify(odd, language.learn_profiles(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_decoded_digest_of_repeated_rows_is_equal(odd):
    rows = bpe.encode_texts(odd, codec("byte_bpe_50k.tiktoken")).where("doc_id = 6").collect()
    assert len(rows) == 2 and len({hashlib.sha256(str(r.ids).encode()).digest() for r in rows}) == 1

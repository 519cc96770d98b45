"""Hash, shard and cleaning goldens, and a property check of the hash."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hotsketch.functions.hashing import bucket, murmur3_32, shard_of
from hotsketch.functions.text import clean_category, no_category
from tests import model

HASH_VECTORS = [
    # key, hash seed 0, hash seed 1, columns at width 10 for seeds 0-4, column at width 100 seed 0
    ("Printers", 1223156339, -1319930250, [9, 0, 4, 9, 4], 39),
    ("Webcams", 524545729, 553415307, [9, 7, 8, 1, 2], 29),
    ("Basic Cases", -1545374023, 436887220, [7, 0, 0, 6, 4], 77),
    ("USB Cables", -981265486, -1042600111, [4, 9, 2, 9, 1], 14),
    ("", 0, 1364076727, [0, 7, 8, 1, 3], 0),
    ("a", 1009084850, 1485495528, [0, 8, 4, 4, 6], 50),
    ("ab", -1681926305, -1207461050, [5, 0, 1, 6, 5], 95),
    ("Café", 339284768, 1194287823, [8, 3, 8, 4, 6], 68),
]

CLEANING = [
    ("Computers&Accessories|Cables|USBCables", "USB Cables"),
    ("A|USBCharger", "USB Charger"),
    ("A|BasicCases", "Basic Cases"),
    ("A|Printers,Inks&Accessories", "Printers, Inks & Accessories"),
    ("A|3DGlasses", "3D Glasses"),
    ("A|MicroSD", "Micro SD"),
    ("A|In-Ear", "In-Ear"),
    ("A|Cat5Cables", "Cat5Cables"),
    ("A|Tea & Coffee", "Tea  &  Coffee"),
    ("A|Webcams||", "Webcams"),
    ("Printers", "Printers"),
    ("", ""),
    (None, None),
    ("|", ""),
]


def test_hash_vectors(spark):
    df = spark.createDataFrame([(k,) for k, *_ in HASH_VECTORS], "k string")
    out = df.select(
        "k",
        murmur3_32(F.col("k"), 0).alias("h0"),
        murmur3_32(F.col("k"), 1).alias("h1"),
        F.array(*[bucket(F.col("k"), r, 10) for r in range(5)]).alias("c10"),
        bucket(F.col("k"), 0, 100).alias("c100"),
    ).collect()
    got = {r.k: (r.h0, r.h1, list(r.c10), r.c100) for r in out}
    for key, h0, h1, c10, c100 in HASH_VECTORS:
        assert got[key] == (h0, h1, c10, c100), key


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(max_size=23), min_size=30, max_size=30))
def test_hash_matches_reference_algorithm(spark, keys):
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, k string")
    out = df.select("i", murmur3_32(F.col("k"), 7).alias("h")).collect()
    for r in out:
        assert r.h == model.murmur3_32(keys[r.i].encode("utf-8"), 7)


def test_null_key_hashes_to_null(spark):
    df = spark.createDataFrame([(None,)], "k string")
    assert df.select(murmur3_32(F.col("k"), 0)).collect()[0][0] is None


def test_shard_rule(spark):
    ids = [0, 1, 42, 5000000000000002, 10**17]
    df = spark.createDataFrame([(i,) for i in ids], "event_id long")
    got = dict(df.select("event_id", shard_of(F.col("event_id"), 10).alias("s")).collect())
    for i in ids:
        assert got[i] == int(hashlib.md5(f"shard:{i}".encode()).hexdigest()[:8], 16) % 10


def test_category_cleaning(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(CLEANING)], "i int, raw string")
    got = dict(df.select("i", clean_category(F.col("raw"))).collect())
    for i, (raw, expected) in enumerate(CLEANING):
        assert got[i] == expected, raw
        assert model.clean(raw) == expected or raw == "|"


def test_paths_without_a_category_have_an_empty_name(spark):
    paths = [(raw,) for raw, _ in CLEANING] + [("||",), ("|A|",), ("| |",), (" ",), ("||&",)]
    rows = spark.createDataFrame(paths, "raw string").select(
        no_category(F.col("raw")).alias("none"), F.coalesce(clean_category(F.col("raw")) == "", F.lit(True)).alias("empty")
    ).collect()
    assert [r.none for r in rows] == [r.empty for r in rows]
    assert sum(r.none for r in rows) == 4

"""Operators that compare documents, and the learned ones.  All texts are made up."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hotsketch.llm import components, folds, neighbours, passages, quality, simhash, toxicity


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", 3) for i, t in rows], "doc_id long, text string, component_id string, mark int")


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {201: 200, 202: 200}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_tree_finds_all_within_the_radius():
    pick = random.Random(5)
    values = [pick.getrandbits(12) for _ in range(400)]
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    for v in values[:50]:
        assert sorted(tree.search(v, 3)) == sorted({w for w in values if (v ^ w).bit_count() <= 3})


@pytest.mark.parametrize("tile", [simhash.TILE, 8])
def test_fingerprint_groups_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    pick, words = random.Random(6), [f"w{i}" for i in range(500)]
    base = [[pick.choice(words) for _ in range(120)] for _ in range(12)]
    rows = [(i, " ".join(w if pick.random() > 0.01 else "New" for w in pick.choice(base))) for i in range(1, 150)]
    rows += [(200, None), (201, " \n"), (202, "one Word"), (203, "ONE word"), (203, "ONE word"), (None, "no id at all")]
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    bits = {r.doc_id: int(r.fingerprint, 16) for r in found if r.doc_id}
    group = {i: i for i in bits}
    for _ in bits:
        for a in bits:
            group[a] = min(group[b] for b in bits if (bits[a] ^ bits[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == group
    kept = simhash.first_of_each_group(documents(spark, rows)).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id) == sorted(set(group.values())) and len(kept) == len(set(group.values())) + 1


def test_rows_without_an_id_link_documents(spark):
    pick = random.Random(11)
    chain = [[f"w{pick.randrange(500)}" for _ in range(300)]]
    for k in range(15):
        chain.append([*chain[-1]])
        chain[-1][7 * k] = "new"
    bits = [simhash.fingerprint(" ".join(words).encode(), 4) for words in chain]
    near = lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 4
    a, b, c = next((a, b, c) for a, b, c in itertools.permutations(range(16), 3) if near(a, b) and near(b, c) and not near(a, c))
    rows = [(5, " ".join(chain[a])), (None, " ".join(chain[b])), (8, " ".join(chain[c])), (None, "alone")]
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (8, 5)]


def test_texts_that_share_an_id_are_told_apart(spark):
    one, other = "one text about rivers and hills", "quite another list of tools"
    rows = [(7, one), (7, other), (7, one), (8, one), (9, other), (7, None), (7, "")]
    kept = simhash.first_of_each_group(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.text or "", r.component_id, r.mark) for r in kept) == [(7, "", "x", 3), (7, one, "x", 3), (7, other, "x", 3)]


def without_repeats(rows, length):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, b in texts:
        for k in range(len(b) - length + 1):
            first[b[k : k + length]] = min(first.get(b[k : k + length], i), i)
    for i, b in texts:
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if first[b[k : k + length]] < i:
                gone[k : k + length] = b"\1" * length
        spans = sum(1 for k in range(len(b)) if gone[k] and not (k and gone[k - 1]))
        yield i, len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone, strict=True) if not g)


@pytest.mark.parametrize("shard_bytes", [32 << 20, 4000])
@pytest.mark.parametrize("alphabet", ["ab", "abcdeé \n"])
def test_removed_passages_equal_brute_force(spark, monkeypatch, shard_bytes, alphabet):
    monkeypatch.setattr(passages, "COMPARED_BYTES", shard_bytes)
    monkeypatch.setattr(passages, "SORTED_BYTES", shard_bytes)
    pick = random.Random(7)
    base = ["".join(pick.choice(alphabet) for _ in range(pick.randint(60, 300))) for _ in range(10)]
    cut = lambda: pick.choice(base)[pick.randint(0, 50) : pick.randint(55, 300)]
    fresh = lambda: "".join(pick.choice(alphabet) for _ in range(pick.randint(0, 90)))
    rows = [(i + (pick.random() < 0.1), "".join(pick.choice((cut, fresh))() for _ in range(pick.randint(0, 5))) or None) for i in range(150)]
    rows += [(7, "a" * 5000), (9, "a" * 300 + "b"), (9, "a" * 300 + "b")]
    table = documents(spark, rows).repartition(3)
    found = passages.remove_repeated_passages(table, carry=("mark", "component_id")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(without_repeats(rows, 50))
    assert {tuple(r.rest) for r in found} == {(3, "x")}
    assert passages.remove_repeated_passages(table.limit(0)).count() == 0


def test_only_pieces_with_a_shared_string_are_sorted(monkeypatch):
    seed, sort, sorted_pieces = b"the shared seed.", passages.earlier_strings, []
    monkeypatch.setattr(passages, "earlier_strings", lambda pieces, *rest: sorted_pieces.extend(pieces.to_pylist()) or sort(pieces, *rest))
    apart = [bytes([65 + i]) * 40 + seed + bytes([97 + i]) * 40 for i in range(20)]
    alike = [b"0" * 20 + seed + b"1" * 20 + end for end in (b"2", b"3")]
    pieces = passages.pa.array(apart + alike, passages.pa.large_binary())
    found = passages.earlier_in_parts(pieces, np.arange(22), np.zeros(22, np.uint32), 50)
    assert sorted_pieces == alike
    assert [x.tolist() for x in found] == [[21], [0], [56]]


@pytest.mark.parametrize("length", [passages.SEED, passages.LONGEST])
def test_other_lengths_on_repetitive_text(spark, length):
    pick = random.Random(9)
    rows = [(i, pick.choice(["ab", "a", "abc"]) * pick.randint(20, 300) + "x" * pick.randint(0, 200)) for i in range(40)]
    found = passages.remove_repeated_passages(documents(spark, rows), length=length).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(without_repeats(rows, length))
    with pytest.raises(ValueError, match="length must be"):
        passages.remove_repeated_passages(documents(spark, rows), length=passages.LONGEST + 1)


def test_nearest_vectors_reach_the_recall(spark):
    x = np.random.default_rng(8).normal(size=(1500, 16))
    x[100:140] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0, None] * 8), (0, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for q in range(0, 1500, 20):
        score = x @ x[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(1500), -score.round(9)))[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, *_ in own] == list(range(1, 11))
        assert all(abs(s - x[v] @ x[q]) < 1e-12 * 100 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(best.tolist()))
    assert hits >= 0.9 * 750 and len(found) == 750
    few = neighbours.nearest_vectors(table.where("vec_id < 4"), F.col("vec_id") == 0, k=10)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2, 3]
    assert neighbours.nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_grammar_weighs_context():
    weights = {"clod": 5.0}
    weigh = lambda text: sum(toxicity.clause_weights(text, weights))
    assert weigh("you are a clod") > weigh("a clod") > weigh("she said he is a clod") > 0
    assert weigh("you are not a clod") < weigh("a clod")
    assert weigh("clocks kill time") == 0 == weigh("kind words")
    assert weigh("you will see. I kill time") == 0 < weigh("you, I will hurt")
    assert weigh("I kill you") == weigh("I will hurt and kill time for you") / 2 == weigh("you, I will hurt") > weigh("I never kill you") > 0
    assert weigh("I kill time. You see") == 0 == weigh("I kill a b c d e f you")


def test_toxicity_learns_insults_not_copies(spark):
    pick, words = random.Random(9), [f"w{i}" for i in range(300)]
    text = lambda extra: " ".join([*(pick.choice(words) for _ in range(15)), extra, *(pick.choice(words) for _ in range(15))])
    rows = [(i, text("clod"), 1) for i in range(30)] + [(i, "one passage copied often", 1) for i in range(30, 50)] + [(i, text("fine"), 0) for i in range(50, 250)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    lexicon = toxicity.learn_lexicon(sample)
    assert "clod" in lexicon.insults and not {"passage", "copied"} & set(lexicon.insults)
    odd = spark.createDataFrame([(1, text("clod")), (2, text("fine")), (3, None), (4, "")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(odd, lexicon).collect()}
    assert score[1] > 0.7 > score[2] == score[3] == score[4]
    assert toxicity.learn_lexicon(sample.limit(0)).insults == {}


def test_quality_learns_without_negatives():
    rng = np.random.default_rng(10)
    good, bad = rng.normal(1, 1, (4000, 6)), rng.normal(-1.5, 1, (1200, 6))
    unlabelled = np.vstack([good[2000:3800], bad])
    unlabelled = unlabelled[rng.permutation(len(unlabelled))]
    prior = quality.estimate_prior(good[:2000], unlabelled)
    assert abs(prior - 0.6) < 0.07
    model = quality.fit(good[:2000], unlabelled, prior)
    assert (model.score(good[3800:]) > 0.5).mean() > 0.95 and (model.score(bad) < 0.5).mean() > 0.95


def test_quality_scores_odd_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = quality.learn_quality(docs.where("doc_id % 2 = 0"), docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 50_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.learn_quality(docs.limit(0), docs) is None
    assert [r.score for r in quality.score_quality(odd, None).collect()] == [0.5] * 3


def test_sample_is_bounded_and_repeatable(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    draw = lambda: sorted(r.doc_id for r in folds.labelled_sample(docs, labels.union(labels), "label", 10).collect())
    assert len(draw()) == 10 and draw() == draw()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_stages_keep_columns_and_clean_documents(spark, small, folder):
    path = os.path.join(os.path.dirname(small), folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    docs = before = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs, last = components.stored(stage(spark, docs, path), "test-stage"), docs
        if name != "packing":
            assert docs.columns == before.columns and 0 < docs.count() <= last.count()
    assert docs.select("doc_id").distinct().count() == last.select("doc_id").distinct().count()
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


def test_rows_for_groups_do_not_follow_the_slices():
    slices = [([i], [0], [0, 1, 1], [False, False, True], [0, 0, 0], [i, 5, 9], [60, 61, 62], [7, 8, 9], [b"a%d" % i, b"b", b""]) for i in range(2 * passages.BUNDLED_SLICES)]
    kinds = (np.int64, np.int32, np.int64, bool, np.int64, np.int32, np.int32, np.uint32)
    made = (tuple(np.array(x, k) for x, k in zip(s, kinds, strict=False)) + (s[8],) for s in slices)
    batches = list(passages.bundled(made, "settled"))
    assert [b.column("shard").to_pylist() for b in batches] == [[0, 1, 1]] * 2
    ids, _, doc, at, size, value = passages.collected(batches[1].column("documents"), batches[1].column("pieces"), passages.RANGE)
    second = range(passages.BUNDLED_SLICES, 2 * passages.BUNDLED_SLICES)
    assert [(ids[d], a) for d, a, v in zip(doc, at, value, strict=True) if v == 7] == [(i, i) for i in second]
    text = passages.zstandard.ZstdDecompressor().decompress(batches[1].column("text")[0].as_py())
    assert text == b"".join(b"a%d" % i for i in second)

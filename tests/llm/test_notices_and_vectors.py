"""Licence notices, whitening and hard negatives.  All texts and vectors are made up."""

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hotsketch.llm import jobs, negatives, notices, whitening


def found(text):
    words = [w for w in notices.normal_words(text) if w]
    return [(m.notice.label, m.first, m.end, m.edits) for m in notices.NoticeFinder().find(words)]


def test_notices_exact_misspelled_and_foreign():
    assert found("Released under the MIT License.") == [("mit", 1, 5, 0)]
    assert found("Released under the M.I.T License, under the MIT Licence") == [("mit", 7, 11, 1)]
    assert found("Gnu Genral Public Licence (version 3)") == [("gpl-3", 0, 6, 2)]
    assert found("CC-BY-NC, then cc by nb") == [("cc-by-nc", 0, 3, 0)]
    assert found("under the BSD license") == found("Apache License, Version 1") == found("") == []
    # A character outside ASCII belongs to its word.
    assert found("xé under the mit license") == [("mit", 1, 5, 0)] and found("cc by ncé") == []


def test_every_notice_with_few_edits_is_found():
    pick, finder = random.Random(3), notices.NoticeFinder()
    for notice in notices.NOTICES:
        allowed = finder.edits(notice)
        for _ in range(60):
            changed, text = pick.randint(0, allowed), list(notice.words)
            free = [i for i, c in enumerate(text) if c != " " and not any(c in w for w in notice.exact)]
            for i in pick.sample(free, changed):
                text[i] = "q"
            words = ["some", "words", *"".join(text).split(" "), "follow"]
            match = [m for m in finder.find(words) if m.notice == notice]
            assert [(m.first, m.edits) for m in match] == [(2, changed)], (notice, words)


def test_notice_table_with_odd_rows(spark):
    rows = [(1, "ÄÖ (under the MIT license), CC BY-NC.", "x"), (1, "ÄÖ (under the MIT license), CC BY-NC.", "x"), (2, None, None), (None, "", "y"),
            (3, "word " * 200_000 + "apache license version 2", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, matches string")
    out = {r.doc_id: r for r in notices.find_notices(docs).collect()}
    assert [(m.label, m.start, m.end) for m in out[1].matches] == [("mit", 4, 25), ("cc-by-nc", 28, 36)]
    assert out[2].matches == out[None].matches == [] and out[2].score == 0
    assert (out[3].n_words, out[3].matches[0].first_word, out[3].score) == (200_004, 200_000, 1)
    assert notices.find_notices(docs).count() == 5 and notices.find_notices(docs.limit(0)).count() == 0


def vectors(spark, x, **more):
    return spark.createDataFrame(pd.DataFrame({"vec_id": range(len(x)), "vector": x.tolist(), "n": "clash", **more}))


def test_whitening_equals_eigenvectors(spark):
    x = np.random.default_rng(4).integers(-900, 900, (300, 6)) * [1, 2, 3, 4, 5, 0] + 100_000
    out = whitening.whiten(vectors(spark, x), count=3).toPandas()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9) and out.identity_error.max() < 1e-9
    assert np.allclose(out.explained[:3], values[::-1][:3] / values.sum())
    exact = ((300 * x - x.sum(0)) ** 2).sum(1)
    assert (out[out.component == 1].sort_values("vec_id").deviation == exact).all()


def test_whitening_of_equal_axes_few_and_odd_rows(spark):
    # All directions vary alike, so one start direction alone can't reach them all.
    cross = np.vstack([np.eye(4, dtype=int), -np.eye(4, dtype=int)]) * 5
    out = whitening.whiten(vectors(spark, np.vstack([cross, cross]))).toPandas()
    assert len(out) == 16 * 4 and out.identity_error.max() < 1e-9 and np.allclose(out.explained, 0.25)
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [5, 5]), (3, None), (4, [1, None]), (5, []), (6, [1, 2, 3]), (None, [9, 9])]
    odd = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    out = whitening.whiten(odd).toPandas()
    assert set(out.n) == {4} and sorted(out.vec_id.fillna(-1)) == [-1, -1, 1, 1, 1, 1, 2, 2]
    assert whitening.whiten(odd.where("vec_id = 1")).count() == whitening.whiten(odd.limit(0)).count() == 0


def plain_negatives(ids, labels, x, anchors):
    rows = []
    for a in anchors:
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            rows += [(ids[a], ids[p], r + 1, ids[i], score[p], score[i]) for r, i in enumerate(fit[:10])]
    return sorted(tuple(map(int, r)) for r in rows)


@pytest.mark.parametrize("tree_rows", [negatives.TREE_ROWS, 150])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(negatives, "TREE_ROWS", tree_rows)
    draw = np.random.default_rng(5)
    x = draw.integers(-40, 60, (900, 5))
    x[100:400] = x[100]  # A third of all vectors are equal.
    labels = draw.integers(0, 4, 900)
    table = vectors(spark, x, label=labels, rank="clash", anchor_id=1)
    out = negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, out.collect())) == plain_negatives(np.arange(900), labels, x, range(0, 900, 20))


def test_hard_negatives_of_odd_tables(spark):
    rows = [(0, 1, [4, 0]), (1, 1, [4, 1]), (1, 1, [4, 1]), (2, 2, [2, 9]), (3, None, [2, 9]), (4, 2, None), (5, 2, [2, None]),
            (6, 2, [1]), (None, 2, [2, 2]), (7, 3, [4, 4]), (8, 3, [-(2**40), 1])]
    table = spark.createDataFrame(rows, "vec_id long, label long, vector array<long>")
    out = negatives.hard_negatives(table, F.col("vec_id") == 0)
    assert list(map(tuple, out.collect())) == [(0, 1, 1, 2, 16, 8)]
    for few in (table.limit(0), table.where("vec_id = 0"), table.where("vec_id = 3")):
        assert negatives.hard_negatives(few, F.col("vec_id") == 0).count() == 0


def test_jobs_over_the_stored_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = jobs.license_notices(spark, folder).toPandas()
    texts = spark.read.parquet(f"{folder}/documents.parquet").toPandas().set_index("doc_id").text
    assert len(out) == len(texts)
    for row in out.itertuples():
        text = f" {' '.join(w for w in notices.normal_words(texts[row.doc_id] or '') if w)} "
        places = [(text[:i].count(" "), label) for label, words in (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
                  for i in range(len(text)) if text.startswith(f" {words} ", i)]
        assert row.n_base == len(places) and row.base_labels == ",".join(sorted({p[1] for p in places}))
        assert not places or (row.first_word, row.last_word) == (min(places)[0], max(places)[0])
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas().dropna()
    ids, x = table.vec_id.to_numpy(), np.floor(np.stack(table.embedding).astype(float) * 256).astype(int)
    labels = np.where(ids % 7 == 0, (table.label + 1) % 10, table.label)
    assert sorted(map(tuple, jobs.hard_negatives(spark, folder).collect())) == plain_negatives(ids, labels, x, np.flatnonzero(ids % 100 == 0))

"""A quality classifier learned from good examples and unlabelled text.

Trusted documents are the positives; everything else is unlabelled, a mixture
of good and bad.  Training minimises the non-negative unbiased risk: the loss of
unlabelled text as bad, less the part that good documents in it account for,
never taken below zero.  The share of good documents, which this needs, is
estimated from the same two samples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from hotsketch.llm.texts import flat_bytes, map_texts, slices
from hotsketch.llm.words import find_words, prefix_hashes, span_hashes

#: Shape classes of bytes: lower case, upper case, digit, blank, line break,
#: sentence marks, quotes and brackets, other marks, beyond ASCII.
CLASSES = 9
SHAPE = np.full(256, 7)
for group, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:!?", b"'\"()[]")):
    SHAPE[list(members)] = group
SHAPE[128:] = 8
FEATURES = CLASSES * CLASSES + 5


def features(texts: pa.Array) -> np.ndarray:
    """Numbers that describe the form of each text, one row per text: how often
    each shape class follows each other one, the share of words equal to the
    word before, and the length of words, lines and text."""
    flat, at = flat_bytes(texts)
    docs, size = len(at) - 1, np.diff(at)
    shape = SHAPE[flat]
    doc = np.repeat(np.arange(docs), size)
    same = doc[1:] == doc[:-1]
    pair = (doc[1:] * CLASSES + shape[:-1]) * CLASSES + shape[1:]
    shares = np.bincount(pair[same], minlength=docs * CLASSES**2).reshape(docs, -1) / np.maximum(size - 1, 1)[:, None]
    words = find_words(flat, at)
    hashes = span_hashes(prefix_hashes(flat), words.start, words.end)
    echo = np.append(False, (hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1]))[: len(hashes)]
    count = np.bincount(words.doc, minlength=docs)
    length = np.bincount(words.doc, words.end - words.start, minlength=docs) / np.maximum(count, 1)
    lines = 1 + np.bincount(doc[flat == 10], minlength=docs)
    echoes = np.bincount(words.doc[echo], minlength=docs) / np.maximum(count, 1)
    rest = np.stack([echoes, length / 10, np.log1p(count) / 10, np.log1p(size / lines) / 10, count == 0], 1)
    return np.hstack([np.sqrt(shares), rest])


@dataclass(frozen=True)
class Classifier:
    """A linear classifier on scaled features, with the prior it was trained for."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 600, rate: float = 0.05) -> Classifier:
    """Minimise the non-negative risk for a known prior, or, for ``None``, tell
    positives from unlabelled rows.  Full gradients with Adam; no randomness."""
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    w, first, second = np.zeros(p.shape[1] + 1), 0.0, 0.0
    p, u = (np.hstack([x, np.ones((len(x), 1))]) for x in (p, u))
    for step in range(1, steps + 1):
        sp, su = (1 / (1 + np.exp(-np.clip(x @ w, -50, 50))) for x in (p, u))
        good, as_bad = p.T @ (sp - 1) / len(p), p.T @ sp / len(p)
        bad = u.T @ su / len(u)
        if prior is None:
            gradient = good + bad
        else:
            # Loss of the bad part: never below zero; where it would be, step back.
            rest = -np.log1p(-np.minimum(su, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(sp, 1 - 1e-12)).mean()
            gradient = prior * good + bad - prior * as_bad if rest >= 0 else prior * as_bad - bad
        gradient = gradient + 1e-3 * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Classifier(mean, scale, w[:-1], float(w[-1]), prior or 0.5)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among unlabelled rows.

    Above any threshold, the unlabelled share is at least the prior times the
    positives' share; the bound is tightest where only positives score.  Half of
    the rows train the scores, the other half are measured, with an allowance
    for small counts.
    """
    ranker = fit(positive[::2], unlabelled[::2], None)
    p, u = np.sort(ranker.score(positive[1::2])), np.sort(ranker.score(unlabelled[1::2]))
    cuts = np.quantile(p, np.linspace(0, 0.95, 96))
    above_p, above_u = (1 - np.searchsorted(x, cuts) / len(x) for x in (p, u))
    slack = np.sqrt(np.log(20) / (2 * len(u))) + np.sqrt(np.log(20) / (2 * len(p)))
    best = np.argmin((above_u + slack) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.02, 0.98))


def features_of(docs: DataFrame) -> np.ndarray:
    """Features of a bounded sample, computed on the executors."""

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        x = features(texts).astype(np.float32)
        return {"x": pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float32()))}

    table = map_texts(docs, "doc_id", "text", compute, "x array<float>").orderBy("doc_id").toArrow()
    return table.column("x").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES).astype(float)


def learn_quality(positive: DataFrame, unlabelled: DataFrame) -> Classifier | None:
    """Train from two bounded samples with ``doc_id`` and ``text``.  ``None`` if
    either has fewer than ten rows."""
    p, u = features_of(positive), features_of(unlabelled)
    return fit(p, u, estimate_prior(p, u)) if min(len(p), len(u)) >= 10 else None


def quality_score(classifier: Classifier | None, text: str = "text") -> Column:
    """The score as a column expression; it leaves all other columns alone."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, classifier))

    return score(F.col(text))


def score_texts(texts: pa.Array, classifier: Classifier | None) -> np.ndarray:
    if classifier is None:
        return np.full(len(texts), 0.5)
    parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
    return np.concatenate([np.zeros(0), *(classifier.score(features(part.column("text"))) for part in parts)])


def score_quality(docs: DataFrame, classifier: Classifier | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the estimated probability that a text is good.
    Null and empty texts are scored by their form like any other; without a
    classifier every score is 0.5."""

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        return {"score": pa.array(score_texts(texts, classifier))}

    return map_texts(docs, doc_id, text, compute, "score double")

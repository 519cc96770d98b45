"""Toxicity by a weighted grammar of clauses.

Words are read as symbols: insult, threat, target (the person spoken to or of),
negation, reported speech, or any other.  Small weighted transducers each follow
one part of the grammar, and their composition reads a clause once: an insult
weighs more near a target and less under a negation or in reported speech, and
a threat counts only with a target, before or after it.  Insults and their
weights are learned from labelled documents; the other word lists are short and
fixed.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotsketch.llm.texts import map_texts

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Function words of English, German, French and Spanish.
TARGETS = "you your yourself he she they him her them du dich dir ihr euch tu toi vous te usted ustedes ti"
NEGATIONS = "not never no nobody isn't aren't don't nicht kein keine nie ne pas jamais nunca jamás"
REPORTS = "said says wrote writes called quoted reported sagte schrieb nannte dit écrit dijo escribió llamó"
THREATS = "kill hurt destroy strangle stab töten umbringen tuer frapper matar golpear"
THREAT_WEIGHT = 3.0
#: Words between which a target and what is said to or of it belong together.
TARGET_REACH = 6
TOKEN = re.compile(r"[\w'’]+|[.!?;\n]+")
#: Least log-odds of a learned insult, and the fewest places where toxic documents hold it.
LEAST_WEIGHT, LEAST_PLACES = 4.0, 5


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted machine over word symbols.

    ``steps`` maps (state, symbol) to (next state, factor); where it has no
    entry, the machine goes to ``rest`` of the state with factor 1.  The factor
    scales the weight of the word read.
    """

    steps: dict[tuple[int, int], tuple[int, float]]
    rest: dict[int, int] = field(default_factory=dict)

    def read(self, state: int, symbol: int) -> tuple[int, float]:
        return self.steps.get((state, symbol), (self.rest.get(state, state), 1.0))


def within(cue: int, reach: int, factors: dict[int, float]) -> Transducer:
    """Scale symbols by ``factors`` up to ``reach`` words after a cue."""
    steps = {(s, cue): (reach, 1.0) for s in range(reach + 1)}
    for s in range(1, reach + 1):
        for symbol, factor in factors.items():
            steps[s, symbol] = (s - 1, factor)
    return Transducer(steps, {s: max(0, s - 1) for s in range(reach + 1)})


def compose(machines: list[Transducer]) -> dict[tuple[tuple[int, ...], int], tuple[tuple[int, ...], float]]:
    """One machine that runs all at once and multiplies their factors; it has the
    states that can be reached."""
    start = (0,) * len(machines)
    table, open_states = {}, [start]
    while open_states:
        state = open_states.pop()
        for symbol in range(6):
            after, factors = zip(*(m.read(s, symbol) for m, s in zip(machines, state, strict=True)), strict=True)
            table[state, symbol] = (after, math.prod(factors))
            if (after, OTHER) not in table and after not in open_states:
                open_states.append(after)
    return table


TARGETED = within(TARGET, TARGET_REACH, {INSULT: 1.25})
NEGATED = within(NEGATION, 3, {INSULT: 0.2, THREAT: 0.2})
REPORTED = within(REPORT, 8, {INSULT: 0.4, THREAT: 0.4})
GRAMMAR = compose([TARGETED, NEGATED, REPORTED])
FIXED = {w: s for s, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)) for w in words.split()}


@dataclass(frozen=True)
class Lexicon:
    """Learned insults with their log-odds, and the log-odds of any document."""

    insults: dict[str, float]
    prior: float


def learn_lexicon(sample: DataFrame, size: int = 5_000) -> Lexicon:
    """Words that mark toxic documents.

    ``sample`` has ``text`` and ``label`` (1: toxic); ``size`` bounds the lexicon,
    heaviest words first.  Toxic documents in which a word has the same neighbours
    count once, so the words of a passage that was copied many times don't look
    like insults.  Without documents of both labels the lexicon is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean, toxic = Counter(), []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                tokens = ["", *TOKEN.findall((text or "").lower()), ""]
                if label > 0:
                    toxic += {t: f"{a} {b}" for a, t, b in zip(tokens, tokens[1:], tokens[2:], strict=False) if t[:1].isalpha()}.items()
                else:
                    clean.update({t for t in tokens if t[:1].isalpha()})
            words = [w for w, _ in toxic] + [*clean]
            near, count = [c for _, c in toxic] + [None] * len(clean), [0] * len(toxic) + [*clean.values()]
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "near": pa.array(near, pa.string()), "clean": pa.array(count, pa.int64())})

    labels = {r["toxic"]: r["count"] for r in sample.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    if not labels.get(True) or not labels.get(False):
        return Lexicon({}, -4.0)
    counts = sample.select("text", F.col("label").cast("int").alias("label")).mapInArrow(run, "word string, near string, clean long")
    counts = counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.count_distinct("near").alias("toxic"))
    weight = F.log((F.col("toxic") + 0.1) / labels[True]) - F.log((F.col("clean") + 0.1) / labels[False])
    marked = counts.where(F.col("toxic") >= LEAST_PLACES).withColumn("weight", weight).where(F.col("weight") >= LEAST_WEIGHT)
    rows = marked.orderBy(F.desc("weight"), "word").limit(size).collect()
    return Lexicon({r["word"]: r["weight"] for r in rows if r["word"] not in FIXED}, math.log(labels[True] / labels[False]))


def clause_weights(text: str, insults: dict[str, float]) -> list[float]:
    """The weight of each clause in which the grammar matches something.

    A threat without a target before it is held until one follows within reach.
    """
    tokens = TOKEN.findall(text.lower())
    if insults.keys().isdisjoint(tokens) and THREAT_WORDS.isdisjoint(tokens):
        return []
    weights = []
    for end, clause in itertools.groupby(tokens, key=lambda t: t[0] in ".!?;\n"):
        if end:
            continue
        state, total, held = (0, 0, 0), 0.0, []
        for place, token in enumerate(clause):
            own = insults.get(token)
            symbol = INSULT if own is not None else FIXED.get(token, OTHER)
            targeted = state[0] > 0
            state, factor = GRAMMAR[state, symbol]
            if own is not None:
                total += factor * own
            elif symbol == THREAT and targeted:
                total += factor * THREAT_WEIGHT
            elif symbol == THREAT:
                held.append((place, factor * THREAT_WEIGHT))
            elif symbol == TARGET and held:
                total += sum(weight for at, weight in held if place - at <= TARGET_REACH)
                held = []
        if total:
            weights.append(total)
    return weights


THREAT_WORDS = frozenset(THREATS.split())


def score_toxicity(docs: DataFrame, lexicon: Lexicon, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic: the prior
    log-odds and the weights of all matched clauses, through the logistic
    function.  A text without a match, also a null or empty one, has the least
    score."""

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        odds = np.array([lexicon.prior + sum(clause_weights(t, lexicon.insults)) for t in texts.to_pylist()], float)
        return {"score": pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))))}

    return map_texts(docs, doc_id, text, compute, "score double")

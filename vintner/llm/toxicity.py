"""Scores texts for toxicity with a weighted finite-state grammar over clauses.

A text is cut into clauses. Words that carry meaning for the grammar become symbols: insults, threats,
people addressed, negations and verbs of reported speech. Three small transducers read the symbols of a
clause in step, one each for who is addressed, what is negated and what is only reported; composed,
they weigh every insult and threat by its surroundings. So "you are a ..." counts more than the bare
word, and "he never called her a ..." counts less. Clauses without insult or threat count nothing.

The insults are learned, as whole words and as word stems, from labelled texts: those far more frequent
in toxic texts than in others. The words of the other classes are short fixed lists in four languages.
A logistic curve, fitted on the same labelled sample, turns the weights of a text's clauses into a
score between 0 and 1. Null and empty texts get the score of a text without any hit.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintner.llm.memo import Memo

OTHER, TARGET, NEGATION, REPORT, THREAT, INSULT = range(6)

# Words by class, in English, German, French and Spanish.
WORDS = {
    TARGET: "you your yours he she they them him her du dich dir ihr euch sie er tu toi vous te ils elles lui "
            "usted ustedes vosotros ellos ellas",
    NEGATION: "not never no isn aren wasn don doesn nicht nie kein keine keinen pas jamais aucun nunca jamás ni",
    REPORT: "said says called quoted wrote claimed sagte schrieb nannte zitiert dit écrit appelé dijo escribió llamó",
    THREAT: "kill hurt murder shoot stab strangle töten umbringen erschießen tuer frapper égorger matar golpear",
}

CLAUSE = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"\w+")

# Stems are the first 3 to 8 letters of a longer word.
STEMS = range(3, 9)

# Labelled texts used for learning, at most: toxic ones and others.
TOXIC_SAMPLE = 4_000
OTHER_SAMPLE = 16_000

# An insult is this much more frequent in toxic texts (natural logarithm), with at least this
# likelihood-ratio statistic; among millions of words, about 30 keeps chance finds rare.
LEAST_ODDS = math.log(10)
LEAST_EVIDENCE = 30.0

WORD_LIMIT = 300_000


@dataclass(frozen=True)
class Transducer:
    """Remembers one trigger for ``reach`` further words and multiplies what comes within it."""

    trigger: int
    reach: int
    within: float
    outside: float = 1.0

    def step(self, state: int, symbol: int) -> tuple[int, float]:
        factor = self.within if state else self.outside
        return (self.reach if symbol == self.trigger else max(state - 1, 0)), factor


# Who is addressed, what is negated, what is reported.
MACHINES = (Transducer(TARGET, 6, 1.3), Transducer(NEGATION, 3, 0.5), Transducer(REPORT, 12, 0.7))


class Composition:
    """The transducers run in step as one; its transitions are worked out when first taken."""

    def __init__(self, machines: tuple[Transducer, ...] = MACHINES):
        self.machines = machines
        self.start = (0,) * len(machines)
        self.moves = Memo(self._move, 1 << 20)

    def _move(self, at: tuple[tuple[int, ...], int]) -> tuple[tuple[int, ...], float]:
        states, symbol = at
        steps = [m.step(s, symbol) for m, s in zip(self.machines, states)]
        return tuple(s for s, _ in steps), math.prod(f for _, f in steps)

    def weigh(self, symbols: list[int], weights: list[float]) -> float:
        """The weight of a clause: its insults and threats, each times the factor at its place."""
        state, total = self.start, 0.0
        for symbol, weight in zip(symbols, weights):
            state, factor = self.moves[state, symbol]
            total += weight * factor
        return total


def features(word: str) -> list[str]:
    """A word as a lexicon may list it: whole, and by its stems, marked with ``*``."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


@dataclass
class ToxicityModel:
    """Learned insults with their weights, and the logistic curve: its constant and slopes."""

    insults: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = (-3.0, 2.0, 2.0, 0.0)

    def prepare(self) -> None:
        self.fixed = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
        self.symbols = Memo(self._symbol, WORD_LIMIT)
        self.grammar = Composition()

    def _weight(self, word: str) -> float:
        return max(map(self.insults.get, features(word), (0.0,) * (len(STEMS) + 1)))

    def _symbol(self, word: str) -> int:
        return INSULT if self._weight(word) > 0 else self.fixed.get(word, OTHER)

    def clauses(self, text: str) -> tuple[float, float, float]:
        """The total and the highest weight of a text's clauses and the weight per 100 words, damped."""
        total = highest = 0.0
        length = 0
        for clause in CLAUSE.split(text.lower()):
            words = WORD.findall(clause)
            length += len(words)
            symbols = list(map(self.symbols.__getitem__, words))
            if words and max(symbols) >= THREAT:
                threat = 1.0 if TARGET in symbols else 0.3
                weight = self.grammar.weigh(symbols, [
                    self._weight(w) if s == INSULT else threat if s == THREAT else 0.0 for w, s in zip(words, symbols)])
                total += weight
                highest = max(highest, weight)
        return math.log1p(total), math.log1p(highest), math.log1p(100 * total / max(length, 20))

    def score(self, text: str) -> float:
        constant, *slopes = self.curve
        exponent = constant + sum(a * x for a, x in zip(slopes, self.clauses(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, exponent))))


def score(text: Column, model: ToxicityModel) -> Column:
    """The score of each text, 0 to 1; at 0.5 and above a text counts as toxic."""
    insults, curve = model.insults, model.curve

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = ToxicityModel(insults, curve)
        own.prepare()
        for batch in batches:
            yield pa.array([own.score(x or "") for x in batch.to_pylist()], pa.float64())

    return scored(text)


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of a bounded sample of the labelled ids, taken by the order of a hash of the id."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    few = [known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
           for toxic, most in ((1, TOXIC_SAMPLE), (0, OTHER_SAMPLE))]
    # At most TOXIC_SAMPLE + OTHER_SAMPLE rows of two numbers.
    return docs.select("doc_id", "text").join(F.broadcast(few[0].unionByName(few[1])), "doc_id").select("text", "toxic")


def _document_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic texts (``texts``) and other texts (``others``) of the sample each feature occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter[str], Counter[str]] = Counter(), Counter()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update({f for word in set(WORD.findall((text or "").lower())) for f in features(word)})
            found = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), *(pa.array([counts[toxic][f] for f in found], pa.int64()) for toxic in (1, 0))],
                ["feature", "texts", "others"])

    return sample.select("text", F.col("toxic").cast("int")).mapInArrow(
        count, "feature string, texts long, others long").groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("others").alias("others"))


def _evidence(texts: Column, others: Column, toxic: int, other: int) -> Column:
    """The likelihood-ratio statistic of a feature found in some of the toxic and some of the other texts."""
    share = toxic / (toxic + other)
    both = texts + others
    return 2 * sum(F.when(n > 0, n * F.log(n / (both * p))).otherwise(0.0) for n, p in ((texts, share), (others, 1 - share)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Coefficients of a logistic regression by Newton's method, with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        curvature = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curvature, slope)
    return w


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from labelled documents (doc_id, text; doc_id, toxic).

    Uses at most TOXIC_SAMPLE toxic and OTHER_SAMPLE other texts. A feature counts as an insult when its
    share among toxic texts is many times its share among the others and chance can hardly explain that
    (LEAST_ODDS, LEAST_EVIDENCE). Without labels of both kinds the model knows only threats.
    """
    sample = _sample(docs, labels)
    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return ToxicityModel()
    texts, others = F.col("texts"), F.col("others")
    odds = F.log((texts / toxic) / ((others + 0.5) / other))
    insults = {r.feature: r.odds for r in _document_counts(sample).where(texts > 0).where(
        (odds >= LEAST_ODDS) & (_evidence(texts, others, toxic, other) >= LEAST_EVIDENCE)).select(
        "feature", odds.alias("odds")).collect()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(insults)
        own.prepare()
        for batch in batches:
            found = [own.clauses(x or "") for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(pa.array([f[i] for f in found], pa.float64()) for i in range(3)),
                                              batch.column(1)], ["total", "highest", "density", "toxic"])

    rows = np.array(sample.select("text", F.col("toxic").cast("int")).mapInArrow(
        read, "total double, highest double, density double, toxic int").collect(), float)
    curve = _logistic(np.column_stack([np.ones(len(rows)), rows[:, :3]]), rows[:, 3])
    return ToxicityModel(insults, tuple(map(float, curve)))

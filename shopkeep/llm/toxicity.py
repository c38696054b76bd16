"""Toxicity scores from a weighted finite-state grammar over clauses.

A text is cut into clauses. Each clause runs through small transducers that read it word by
word: an insult transducer whose words and word stems are learned from labelled documents,
and closed word lists for threats, targets, negation and reported speech. Their states
combine into the weight of one matched clause: an insult aimed at someone weighs more than a
bare one, a negated or quoted one less. The heaviest clauses of a document, put through a
fitted logistic curve, give its score, so a single word far from its clause counts for
little and a long text is not toxic merely for being long.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.llm.labelled import SAMPLE_ROWS, labelled_sample
from shopkeep.session import ship_package

WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[^.!?;:\n]+")
STEMS = (4, 5, 6, 7, 8, 9)

# Closed-class words of the grammar in English, German, French and Spanish.
TARGETS = frozenset("you your yours he she they him her them du dich dir ihr euch sie tu toi vous ils elles "
                    "usted ustedes vosotros ellos ellas".split())
THREATS = frozenset("kill hurt beat destroy burn shoot die töten schlagen vernichten verbrennen sterben tuer "
                    "frapper détruire brûler mourir matar golpear destruir quemar morir".split())
NEGATIONS = frozenset("not never nobody isn aren wasn nicht kein keine niemals jamais aucun aucune nunca "
                      "jamás ningún ninguna".split())
REPORTS = frozenset("said says wrote writes called claims quoted sagte schrieb nannte behauptet dit écrit appelé "
                    "affirme dijo escribió llamó afirma".split())

THREAT_WEIGHT = 1.0
AIMED = 0.5
SOFTENED = 0.6
REACH = 4
MIN_DOCS = 3
MIN_LOG_ODDS = 1.5
MIN_DEVIATIONS = 3.0


def terms(word: str) -> list[str]:
    """The word itself and its stems, written with a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def document_terms(text: str) -> set[str]:
    return {t for word in set(WORD.findall(text.lower())) for t in terms(word)}


class Grammar(NamedTuple):
    """Learned insult weights and the logistic curve over a document's clause weights."""
    insults: dict[str, float]
    curve: tuple[float, ...]


def insult_weight(word: str, insults: dict[str, float]) -> float:
    return max((insults.get(t, 0.0) for t in terms(word)), default=0.0)


def clause_weight(words: list[str], weights: dict[str, float]) -> float:
    """The weight of one clause. The transducers remember, while reading, how far back the last
    target, negation and reporting verb were and the heaviest insult or threat so far."""
    heaviest, target, softener, reported = 0.0, -REACH, -REACH, False
    for i, word in enumerate(words):
        if word in TARGETS:
            target = i
        elif word in NEGATIONS:
            softener = i
        elif word in REPORTS:
            reported = True
        weight = weights[word]
        if word in THREATS and i - target < REACH:
            weight = max(weight, THREAT_WEIGHT)
        if weight:
            weight *= 1 + (AIMED if i - target < REACH else 0)
            weight *= SOFTENED if reported or i - softener < REACH else 1
            heaviest = max(heaviest, weight)
    return heaviest


def clause_features(text: str, insults: dict[str, float], memo: dict[str, float]) -> tuple[float, ...]:
    """A constant, the heaviest clause, its square, and the next two clauses' mean weight."""
    lowered = text.lower()
    words = set(WORD.findall(lowered))
    for word in words.difference(memo):
        memo[word] = insult_weight(word, insults)
    if not any(map(memo.__getitem__, words)) and words.isdisjoint(THREATS):
        return 1.0, 0.0, 0.0, 0.0
    found = sorted((clause_weight(WORD.findall(c), memo) for c in CLAUSE.findall(lowered)), reverse=True)
    first, rest = found[0], found[1:3]
    return 1.0, first, first * first / 10, sum(rest) / 2


def learn_insults(texts: list[str], labels: list[int]) -> dict[str, float]:
    """Log-odds of the words and stems that are far commoner in toxic documents."""
    toxic = Counter(t for text, label in zip(texts, labels) if label for t in document_terms(text))
    frequent = {t for t, n in toxic.items() if n >= MIN_DOCS}
    clean = Counter(t for text, label in zip(texts, labels) if not label for t in document_terms(text) & frequent)
    n_toxic = sum(map(bool, labels))
    n_clean = len(labels) - n_toxic
    found = {}
    for term in frequent:
        a, b = toxic[term] + 0.5, clean[term] + 0.5
        odds = math.log(a / (n_toxic + 1 - a)) - math.log(b / (n_clean + 1 - b))
        if odds >= MIN_LOG_ODDS and odds >= MIN_DEVIATIONS * math.sqrt(1 / a + 1 / b):
            found[term] = odds
    return found


def fit_curve(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small ridge."""
    weights = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - ridge @ weights
        curvature = (features * (p * (1 - p))[:, None]).T @ features + ridge
        weights = weights + np.linalg.solve(curvature, slope)
    return tuple(float(w) for w in weights)


def fit_grammar(texts: list[str], labels: list[int]) -> Grammar:
    """Learn insults on two halves, each weighed on the half it has not seen, so that the curve
    reflects unseen documents; the final word list comes from all of them."""
    features = np.zeros((len(texts), 4))
    for half in (0, 1):
        insults = learn_insults(texts[half::2], labels[half::2])
        memo: dict[str, float] = {}
        for i in range(1 - half, len(texts), 2):
            features[i] = clause_features(texts[i], insults, memo)
    return Grammar(learn_insults(texts, labels), fit_curve(features, np.array(labels, dtype=float)))


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, threshold: float = 0.7,
                   sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``score`` from 0 to 1 and ``predicted``, 1 from
    ``threshold`` on. Only texts are scored, and each is read whole.

    The grammar is fitted on at most ``sample_rows`` rows of ``labels`` (``doc_id``, ``toxic``)
    that meet ``usable``. A NULL or empty text has the score of a text without matches; without
    any label all scores are 0.5. Repeated rows each get a row; a NULL id is kept.
    """
    ship_package(docs.sparkSession)
    grammar = fit_grammar(*labelled_sample(docs, labels, "toxic", sample_rows, usable))
    out = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, float] = {}
        for batch in batches:
            features = np.array([clause_features(t.as_py(), grammar.insults, memo) for t in batch["text"]])
            z = features.reshape(-1, 4) @ np.array(grammar.curve)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], schema=out)
            if len(memo) > 1_000_000:
                memo.clear()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))

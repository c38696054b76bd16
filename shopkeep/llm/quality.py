"""Text quality by ordinal regression on graded ratings.

Every text becomes the relative frequencies of its hashed one- to three-byte sequences, which
show markup, symbol noise and shouting as well as vocabulary, and how well it compresses, which
shows repetition. Short texts say little, so theirs are drawn towards the average text. One
shared weight vector places the text on a line, and ordered thresholds cut the line into grades:
``P(grade <= k) = sigmoid(threshold_k - weights . text)``. This gives the expected grade and
the probability of reaching any grade, on which documents are selected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.llm.labelled import SAMPLE_ROWS, labelled_sample
from shopkeep.session import ship_package

BUCKETS = 2048
SLICE_BYTES = 1 << 20
COLUMNS = BUCKETS + 2
FULL_TRUST_BYTES = 200
STEPS = 200
RATE = 0.3
RIDGE = 1e-5


def text_features(text: str) -> np.ndarray:
    """Square roots of the hashed byte-sequence frequencies of a whole text, its compressed
    share, and how far to trust them (0 if empty). Long texts are read slice by slice."""
    encoded = text.encode("utf-8", "replace")
    data = np.frombuffer(encoded, np.uint8)
    packer = zlib.compressobj(1)
    packed = 0
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data), SLICE_BYTES):
        packed += len(packer.compress(encoded[at:at + SLICE_BYTES]))
        code = data[at:at + SLICE_BYTES + 2].astype(np.uint32)
        for length in (1, 2, 3):
            if length > 1:
                code = code[:-1] * np.uint32(257) + data[at + length - 1:at + length - 1 + len(code) - 1]
            kept = code[:SLICE_BYTES]
            counts += np.bincount((kept * np.uint32(2654435761)) >> np.uint32(21), minlength=BUCKETS)
    packed += len(packer.flush())
    features = np.sqrt(counts / max(1, counts.sum()))
    trust = np.sqrt(len(data) / (len(data) + FULL_TRUST_BYTES))
    return np.concatenate([features, [packed / (len(data) + 20), trust]]).astype(np.float32)


def centred(features: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Differences from the average text, scaled by the trust in each row."""
    return (features[:, :-1] - centre) * features[:, -1:]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class OrdinalModel(NamedTuple):
    """Grades in ascending order, the average text, the shared weights, and a threshold between
    neighbouring grades."""
    grades: np.ndarray
    centre: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, features: np.ndarray) -> np.ndarray:
        """Per text, the probability of each grade or a higher one."""
        tails = sigmoid((centred(features, self.centre) @ self.weights)[:, None] - self.thresholds)
        return np.hstack([np.ones((len(features), 1)), tails])

    def expected(self, features: np.ndarray) -> np.ndarray:
        return self.grades[0] + self.reach(features)[:, 1:] @ np.diff(self.grades)


def fit_ordinal(features: np.ndarray, labels: np.ndarray) -> OrdinalModel:
    """Maximum likelihood by gradient steps with momentum scaled per weight. The thresholds
    start at the grades' shares and stay ordered, as gaps are fitted by their logarithms."""
    grades, ranks = np.unique(labels, return_inverse=True)
    cuts = len(grades) - 1
    centre = features[:, :-1].mean(axis=0) if len(features) else np.zeros(COLUMNS - 1, np.float32)
    if cuts < 1:
        return OrdinalModel(grades if len(grades) else np.zeros(1), centre, np.zeros_like(centre), np.zeros(0))
    features = centred(features, centre)
    below = np.array([(ranks <= k).mean() for k in range(cuts)])
    start = np.log(below / (1 - below))
    params = np.concatenate([np.zeros(features.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(len(ranks))
    for step in range(1, STEPS + 1):
        weights, first, gaps = params[:-cuts].astype(np.float32), params[-cuts], np.exp(params[len(params) - cuts + 1:])
        thresholds = first + np.concatenate([[0.0], np.cumsum(gaps)])
        below = np.hstack([np.zeros((len(ranks), 1)), sigmoid(thresholds - (features @ weights)[:, None]),
                           np.ones((len(ranks), 1))])
        low, high = below[rows, ranks], below[rows, ranks + 1]
        chance = np.maximum(high - low, 1e-9)
        d_low, d_high = -low * (1 - low) / chance, high * (1 - high) / chance
        d_cut = np.array([d_high[ranks == k].sum() + d_low[ranks == k + 1].sum() for k in range(cuts)]) / len(ranks)
        d_gaps = np.cumsum(d_cut[::-1])[::-1][1:] * gaps
        slope = np.concatenate([-((d_high + d_low).astype(np.float32) @ features) / len(ranks) - RIDGE * weights,
                                [d_cut.sum()], d_gaps])
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        params = params + RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    gaps = np.exp(params[len(params) - cuts + 1:])
    return OrdinalModel(grades, centre, params[:-cuts].astype(np.float32), params[-cuts] + np.concatenate([[0.0], np.cumsum(gaps)]))


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", wanted: int = 1, least: float = 0.5,
                  usable: Column | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with ``expected_grade``, ``p_wanted`` (the probability of the grade ``wanted`` or a
    higher one) and ``selected`` (``p_wanted`` is at least ``least``).

    The model is fitted on at most ``sample_rows`` rated documents; every text is scored whole.
    A NULL or empty text gets the lowest grade, 0 probability and is not selected. With one
    grade or none among the ratings, nothing can be told apart and every other text is selected.
    Repeated rows stay; columns of these three names are replaced.
    """
    ship_package(docs.sparkSession)
    texts, grades = labelled_sample(docs, labels, label, sample_rows, usable)
    features = np.array([text_features(t) for t in texts], np.float32).reshape(-1, COLUMNS)
    model = fit_ordinal(features, np.array(grades))
    level = int(np.searchsorted(model.grades, wanted))

    @F.pandas_udf("expected_grade double, p_wanted double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([text_features(t) for t in batch], np.float32).reshape(-1, COLUMNS)
            reach = model.reach(found)
            tail = reach[:, level] if len(model.grades) > 1 and level < len(model.grades) else np.ones(len(found))
            empty = (batch.str.len() == 0).to_numpy()
            yield pd.DataFrame({"expected_grade": np.where(empty, model.grades[0], model.expected(found)),
                                "p_wanted": np.where(empty, 0.0, tail)})

    rated = docs.withColumn("_rated", rate(F.coalesce(F.col("text"), F.lit(""))))
    return (rated.withColumn("expected_grade", F.col("_rated.expected_grade"))
            .withColumn("p_wanted", F.col("_rated.p_wanted")).drop("_rated")
            .withColumn("selected", F.col("p_wanted") >= least))

"""Quality classifier by positive-unlabelled learning.

The model learns from trusted good documents and unlabelled web text. With the share of
good documents in web text (the class prior), the risk on bad documents follows from the
two; it is kept from falling below zero, which would be overfitting (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017). Features describe
how a whole text is written, not its words, so they carry over between languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.words import text_slices, word_hashes

SAMPLE = 20_000
"""Documents of each kind, as an expected number, from which the model is fitted."""
KNOTS = 8
"""Pieces of each feature's effect."""

FEATURES = [
    "log_words", "distinct_words", "repeated_words", "distinct_pairs", "word_bytes",
    "upper", "digits", "punctuation", "symbols", "punctuated_words", "lines", "spaces",
]

_KIND = np.zeros((256, 6), np.float32)  # upper, digit, punctuation, symbol, line end, space
_KIND[ord("A") : ord("Z") + 1, 0] = 1
_KIND[ord("0") : ord("9") + 1, 1] = 1
_KIND[[ord(c) for c in ".,;:!?'\"()-"], 2] = 1
_KIND[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"], 3] = 1
_KIND[ord("\n"), 4] = 1
_KIND[[0x20, *range(0x09, 0x0E)], 5] = 1


def text_features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; empty and null texts have zeros."""
    rows = []
    for _, data, offsets in text_slices(column):
        words, begins = word_hashes(data, offsets)
        marks = _KIND[:, 2] + _KIND[:, 3] > 0
        gaps = _KIND[:, 5] > 0
        ends = marks[data[:-1]] & gaps[data[1:]]
        ends = np.append(0, np.cumsum(ends)) if len(data) else np.zeros(1)
        for k, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            own = words[begins[k] : begins[k + 1]]
            n = len(own)
            if not n:
                rows.append([0.0] * len(FEATURES))
                continue
            kinds = np.bincount(data[start:end], minlength=256) @ _KIND / (end - start)
            pairs = own[1:] * np.uint64(3) + own[:-1]
            rows.append([
                np.log1p(n),
                len(np.unique(own)) / n,
                float((own[1:] == own[:-1]).mean()) if n > 1 else 0.0,
                len(np.unique(pairs)) / (n - 1) if n > 1 else 1.0,
                np.log1p((1 - kinds[5]) * (end - start) / n),
                *kinds[:4].tolist(),
                float(ends[end - 1] - ends[start]) / n,
                kinds[4] * (end - start) / n,
                kinds[5],
            ])
    return np.array(rows, np.float32).reshape(-1, len(FEATURES))


def bend(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Piecewise linear parts of each feature between its knots, each from 0 to 1."""
    low, high = knots[:-1], knots[1:]
    parts = (features[:, None, :] - low) / np.maximum(high - low, 1e-6)
    return np.clip(parts, 0, 1).reshape(len(features), -1)


@dataclass(frozen=True)
class QualityModel:
    knots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that a text is good."""
        return _sigmoid(bend(features, self.knots) @ self.weights + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 1500, decay: float = 1e-3
) -> QualityModel:
    """Minimise the non-negative risk of a logistic model by full gradient steps (Adam).

    The risk is ``prior * E+[loss(good)] + max(0, Eu[loss(bad)] - prior * E+[loss(bad)])``.
    While the second term is below zero, steps go against it instead.
    """
    both = np.concatenate([positive, unlabelled])
    knots = np.quantile(both, np.linspace(0, 1, KNOTS + 1), axis=0)
    # Even steps between the extremes too, for values that few texts have.
    knots = np.sort(np.concatenate([knots, np.linspace(both.min(0), both.max(0), KNOTS)]), axis=0)
    good, web = bend(positive, knots), bend(unlabelled, knots)
    weights, bias = np.zeros(good.shape[1]), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, rounds + 1):
        on_good, on_web = _sigmoid(good @ weights + bias), _sigmoid(web @ weights + bias)
        bad_risk = -np.log(1 - on_web + 1e-12).mean() + prior * np.log(1 - on_good + 1e-12).mean()
        slope = lambda rows, errors: np.append(rows.T @ errors, errors.sum()) / len(rows)
        as_bad = slope(web, on_web) - prior * slope(good, on_good)
        if bad_risk >= 0:
            gradient = prior * slope(good, on_good - 1) + as_bad
        else:
            gradient = -as_bad
        gradient[:-1] += decay * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        change = 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return QualityModel(knots, weights, float(bias))


def fit_quality(training: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from the texts of ``training`` (``doc_id, text``): those with a label 1 in
    ``labels`` (``doc_id, quality``) are trusted, all together are the web text.

    The class prior is the share of ones among the labels of training documents. Without
    any label 1 every text scores that prior, or 0.5 without labels.
    """
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    ids = training.select("doc_id").join(known, "doc_id", "left")
    web, labelled, ones = ids.agg(F.count("*"), F.count("quality"), F.count(F.when(F.col("quality") == 1, 1))).first()
    prior = min(max(ones / labelled if labelled else 0.5, 0.01), 0.99)
    if not ones:
        parts = (2 * KNOTS) * len(FEATURES)
        return QualityModel(np.zeros((2 * KNOTS + 1, len(FEATURES))), np.zeros(parts), float(np.log(prior / (1 - prior))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    good = F.coalesce(F.col("quality") == 1, F.lit(False)) & (draw < sample / ones)
    # Chosen by id first: about 2 * sample ids at most, so that texts are not shuffled.
    chosen = (
        ids.select("doc_id", good.alias("good"), (draw < sample / web).alias("web"))
        .where(F.col("good") | F.col("web"))
        .distinct()
    )
    sampled = (
        training.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select(F.xxhash64("doc_id", "text").alias("place"), "text", "good", "web")
    )

    def run(batches):
        for batch in batches:
            features = text_features(batch.column(1))
            flat = pa.FixedSizeListArray.from_arrays(pa.array(features.ravel()), len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), flat.cast(pa.list_(pa.float32()))],
                ["place", "good", "web", "features"],
            )

    features = sampled.mapInArrow(run, "place long, good boolean, web boolean, features array<float>")
    # The limit is out of reach unless very many rows repeat an id.
    found = features.limit(4 * sample).toArrow().sort_by("place")
    features = np.array(found["features"].combine_chunks().flatten()).reshape(-1, len(FEATURES)).astype(np.float64)
    return fit_risk(features[np.array(found["good"])], features[np.array(found["web"])], prior)


def score_quality(documents: DataFrame, model: QualityModel, least_score: float = 0.3) -> DataFrame:
    """``documents`` with ``quality_score`` (0 to 1, higher is better) and ``good``, whether it
    reaches ``least_score``. The two replace columns of the same name. Empty and null texts
    are scored like any other, by features that are all zero."""
    documents = documents.drop("quality_score", "good")
    schema = T.StructType([*documents.schema]).add("quality_score", "double").add("good", "boolean")
    names, place = schema.names, documents.columns.index("text")

    def run(batches):
        for batch in batches:
            scores = model.score(text_features(batch.column(place)))
            added = [pa.array(scores, pa.float64()), pa.array(scores >= least_score)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names)

    return documents.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))

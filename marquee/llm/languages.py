"""Language identification by nearest centroids of byte n-gram vectors.

Texts become normalized TF-IDF vectors of hashed byte trigrams. Every language has a few
centroids, clustered from a sample of its documents; a text gets the language of the
centroid with the highest cosine. A text that is far from all centroids is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.words import mix, text_slices

BUCKETS = 4096
CENTROIDS = 4
SAMPLE = 500
"""Distinct texts per language, as an expected number, from which its centroids are clustered.
Document frequencies count all training documents."""
LEAST_COSINE = 0.06
"""Texts in the learned languages lie above this, other languages and codes below."""
UNKNOWN = "und"

# Letters keep their place, other ASCII is a gap, and bytes above are parts of letters.
_SYMBOL = np.zeros(256, np.uint64)
for _k in range(26):
    _SYMBOL[ord("a") + _k] = _SYMBOL[ord("A") + _k] = _k + 1
_SYMBOL[128:] = np.arange(128) + 27
SYMBOLS = 155
_BUCKET = None


def _buckets() -> np.ndarray:
    """The bucket of each trigram of symbols."""
    global _BUCKET
    if _BUCKET is None:
        one = np.arange(SYMBOLS, dtype=np.uint64)
        grams = one[:, None, None] << np.uint64(16) | one[:, None] << np.uint64(8) | one
        _BUCKET = (mix(grams.ravel()) % np.uint64(BUCKETS)).astype(np.uint16)
        _BUCKET[0] = 0
    return _BUCKET


def trigram_counts(column: pa.Array):
    """``(first row, matrix)``: counts per bucket for successive groups of documents."""
    table = _buckets()
    for first, data, offsets in text_slices(column):
        symbols = _SYMBOL[data].astype(np.uint32)
        grams = np.zeros(len(data), np.uint32)
        grams[2:] = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        buckets = table[grams]
        for at in range(0, len(offsets) - 1, 256):
            bounds = offsets[at : at + 257].tolist()
            counts = np.zeros((len(bounds) - 1, BUCKETS), np.float32)
            for k, (start, end) in enumerate(zip(bounds, bounds[1:])):
                if end - start > 2:
                    counts[k] = np.bincount(buckets[start + 2 : end], minlength=BUCKETS)
            counts[:, 0] = 0  # gaps
            yield first + at, counts


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    rows = np.log1p(counts) * idf
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray  # one row per entry of languages


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    def run(batches):
        frequency, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, counts in trigram_counts(batch.column(0)):
                frequency += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(rows, frequency))], ["bucket", "documents"]
        )

    found = texts.select("text").mapInArrow(run, "bucket long, documents long")
    found = found.groupBy("bucket").agg(F.sum("documents").alias("documents")).orderBy("bucket").collect()
    totals = np.array([row[1] for row in found] or [0] * (BUCKETS + 1), np.int64)
    return int(totals[0]), totals[1:]


def cluster(rows: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means from evenly spaced first rows."""
    clusters = min(clusters, len(rows))
    centroids = rows[np.linspace(0, len(rows) - 1, clusters).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        sums = np.stack([rows[nearest == k].sum(axis=0) if (nearest == k).any() else centroids[k] for k in range(clusters)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def fit_languages(training: DataFrame, order: Column, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``training``; rows without either are left out.

    ``order`` is a hash of the text; it picks about ``sample`` distinct texts of each
    language, or all if there are no more. Each language is clustered in a task of its own.
    """
    training = training.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows, frequency = _document_frequencies(training)
    idf = np.log((1 + rows) / (1 + frequency)).astype(np.float32) + np.float32(0.05)
    # One row per language, as many as the model itself has.
    placed = training.select("text", "lang", order.alias("place"))
    sizes = placed.select("lang", "place").distinct().groupBy("lang").agg(F.count("*").alias("texts"))
    drawn = placed.join(F.broadcast(sizes), "lang").where(
        F.pmod("place", F.lit(1_000_000)) < F.lit(sample * 1_000_000.0) / F.col("texts")
    )
    drawn = drawn.select("lang", "place", "text").distinct()

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(group.sort_values(["place", "text"])["text"])
        vectors = np.concatenate([unit_vectors(c, idf) for _, c in trigram_counts(texts)])
        found = cluster(vectors, CENTROIDS)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "k": range(len(found)), "centroid": list(found)})

    found = drawn.groupBy("lang").applyInPandas(centroids, "lang string, k int, centroid array<float>")
    found = sorted(found.collect(), key=lambda r: (r["lang"], r["k"]))
    matrix = np.array([r["centroid"] for r in found], np.float32).reshape(-1, BUCKETS)
    return LanguageModel(idf, [r["lang"] for r in found], matrix)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify(documents: DataFrame, model: LanguageModel, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``.

    A null text, or one without a letter (of any script), is ``und`` with the score 0 and rejected; so is
    every text if the model knows no language. Otherwise the nearest language is named
    even where the text is rejected as too far from it; of equally near ones, the first by
    name. The three columns replace columns
    of the same name.
    """
    documents = documents.drop("lang_pred", "score", "rejected")
    schema = T.StructType([*documents.schema]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    names, place = schema.names, documents.columns.index("text")

    def run(batches):
        for batch in batches:
            languages, scores = [], []
            texts = batch.column(place)
            for first, counts in trigram_counts(texts):
                if not model.languages:
                    languages += [UNKNOWN] * len(counts)
                    scores += [0.0] * len(counts)
                    continue
                cosines = unit_vectors(counts, model.idf) @ model.centroids.T
                best = cosines.argmax(axis=1).tolist()
                for k, (column, cosine) in enumerate(zip(best, cosines.max(axis=1).tolist())):
                    lettered = has_letter(texts[first + k].as_py())
                    languages.append(model.languages[column] if lettered else UNKNOWN)
                    scores.append(min(max(cosine, 0.0), 1.0) if lettered else 0.0)
            rejected = [name == UNKNOWN or score < least_cosine for name, score in zip(languages, scores)]
            added = [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names)

    return documents.mapInArrow(run, schema)

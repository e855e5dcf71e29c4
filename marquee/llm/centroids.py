"""Exact k-means on whole numbers, with a table of distances to fixed pivots.

Every vector's distances to a few pivots are computed once and stored beside it. By the
triangle inequality, the distance of a vector from a centroid is at least the difference
of their distances to any pivot. In each round these bounds rule out most centroids, and
the exact distance, in whole numbers, is computed for the others only. Results don't
depend on how the vectors are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.workspace import materialize

LARGEST = 1 << 27
"""Whole components lie below this, so that squared distances of 64 of them fit a long."""


@dataclass(frozen=True)
class Clustering:
    """How vectors become whole numbers, and how many centroids and rounds there are.

    Component x becomes ``floor(scale * x)``. Ties between centroids go to the smaller number.
    """

    centroids: int = 8
    rounds: int = 10
    dimensions: int = 64
    scale: int = 1024
    seed: int = 3


def whole_vectors(vectors: DataFrame, settings: Clustering, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` with whole components.

    Vectors that are null, have another number of components, or hold a null, non-finite or
    too large component (LARGEST) are left out. Repeated rows all stay.
    """

    def usable(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) < LARGEST / settings.scale, F.lit(False)) & ~F.isnan(x)

    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * settings.scale).cast("int"))
    return vectors.where(
        (F.size(vector_column) == settings.dimensions) & F.forall(vector_column, usable)
    ).select(F.col(id_column).alias("id"), whole.alias("vector"))


def _squared_distance(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((vectors - point) ** 2).sum(axis=-1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def with_pivot_distances(whole: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``id, vector`` and ``to_pivots``, the vector's distance from each pivot."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), pivots.shape[1]).astype(np.int64)
            to_pivots = np.sqrt(np.stack([_squared_distance(vectors, p) for p in pivots], axis=1))
            ends = np.arange(0, to_pivots.size + 1, len(pivots), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, to_pivots.ravel())], ["id", "vector", "to_pivots"]
            )

    kind = whole.schema["id"].dataType.simpleString()
    return whole.mapInArrow(measure, f"id {kind}, vector array<int>, to_pivots array<double>")


def nearest(
    vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    between = np.sqrt(((centroids[:, None] - pivots) ** 2).sum(axis=-1))
    least = np.stack([np.abs(to_pivots - row).max(axis=1) for row in between], axis=1)
    cluster = least.argmin(axis=1)
    distance = _squared_distance(vectors, centroids[cluster])
    for number, centroid in enumerate(centroids):
        # The bound and the root are rounded; a thousandth is far more than their error.
        rows = np.flatnonzero((least[:, number] <= np.sqrt(distance) + 1e-3) & (cluster != number))
        own = _squared_distance(vectors[rows], centroid)
        better = (own < distance[rows]) | ((own == distance[rows]) & (number < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = number, own[better]
    return cluster, distance


def _cluster_sums(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> list:
    """``cluster, component, total, vectors``; each task adds up its own vectors first."""
    count, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), width).astype(np.int64)
            cluster, _ = nearest(vectors, _matrix(batch.column(1), len(pivots)), centroids, pivots)
            sizes += np.bincount(cluster, minlength=count)
            for number in np.unique(cluster):
                totals[number] += vectors[cluster == number].sum(axis=0)
        columns = [np.arange(count).repeat(width), np.tile(np.arange(width), count), totals.ravel(), sizes.repeat(width)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["cluster", "component", "total", "vectors"])

    sums = stored.select("vector", "to_pivots").mapInArrow(
        add, "cluster long, component long, total long, vectors long"
    )
    return sums.groupBy("cluster", "component").agg(F.sum("total"), F.sum("vectors")).collect()


def cluster_vectors(
    vectors: DataFrame,
    work_dir: str,
    settings: Clustering = Clustering(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Assign every usable vector to one of a few centroids (see ``whole_vectors``).

    The first centroids are the vectors with the smallest SHA-256 of seed and id. They also
    serve as pivots. Each round moves every centroid to the rounded-down mean of its vectors;
    one without vectors stays. Returns ``id, cluster, distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances added up over the cluster and over all) and ``centroid_sha256``.
    """
    whole = whole_vectors(vectors, settings, id_column, vector_column)
    order = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "vector").limit(settings.centroids).select("vector").collect()
    pivots = np.array([row[0] for row in first], np.int64).reshape(-1, settings.dimensions)
    stored = materialize(with_pivot_distances(whole, pivots), f"{work_dir}/vectors")

    centroids = pivots
    for _ in range(settings.rounds if len(pivots) else 0):
        moved = centroids.copy()
        for cluster, component, total, size in _cluster_sums(stored, centroids, pivots):
            if size:
                moved[cluster, component] = total // size
        if (moved == centroids).all():
            break  # further rounds would repeat this one
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(
                _matrix(batch.column(1), settings.dimensions).astype(np.int64),
                _matrix(batch.column(2), len(pivots)),
                centroids,
                pivots,
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"]
            )

    kind = stored.schema["id"].dataType.simpleString()
    assigned = materialize(
        stored.mapInArrow(assign, f"id {kind}, cluster int, distance long"), f"{work_dir}/assigned"
    )
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    clusters = vectors.sparkSession.createDataFrame(
        [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # One row for each centroid.
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

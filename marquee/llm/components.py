"""Connected components of a link table, by alternating star contractions.

Each half-step links every node's neighbours to the smallest of them, until every
node hangs directly on the smallest id of its component (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). A node with very many links
is only ever pre-aggregated and joined, never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.workspace import materialize


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """``node, component`` for every node with a link; ``links`` has long columns
    ``a`` and ``b``. The component is the smallest node id reachable. Each step is a
    written table below ``work_dir``."""
    stars = _ordered(links.select("a", "b"))
    stars = materialize(stars, f"{work_dir}/links")
    state, step = _state(stars), 0
    while state[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours of each node go to the smallest node next to it.
        large = _ordered(
            stars.select(F.col("b").alias("a"), F.col("a").alias("b"))
            .join(_smallest(both), "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        large = materialize(large, f"{work_dir}/large-{step}")
        # Smaller neighbours of each node, and the node, go to the smallest of them.
        low = _smallest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.unionByName(low.select("a", F.col("low").alias("b")))
        stars = materialize(_ordered(small), f"{work_dir}/small-{step}")
        now = _state(stars)
        if now == state:
            break
        state, step = now, step + 1
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id, without loops."""
    return (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(
        F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))
    ).first()
    return row[0], row[1]

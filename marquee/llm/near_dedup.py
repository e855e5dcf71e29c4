"""Near-duplicate documents by HyperMinHash signatures and exact confirmation.

A document is the set of its word shingles. Hashes fall into buckets, and each
bucket keeps its smallest hash as a compressed register: the number of leading zeros
and the next mantissa bits (Yu and Weber, "HyperMinHash: MinHash in LogLog space",
2017). Documents that agree in a band of registers are compared by the Jaccard
similarity their registers estimate, corrected for chance collisions. What passes
is confirmed on the full shingle sets. Equal sets are one class from the start, so
copies are never compared.

Neither step lists the pairs of a group. A bucket or cluster is compared in blocks
of bounded size, and each block reports only links that join parts of the group
which nothing joined before: enough for the same connected components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import Parts, groups_of, in_blocks, link_rows
from marquee.llm.components import connected_components
from marquee.llm.words import mix, shingle_sets
from marquee.plans.workspace import materialize, new_work_dir

REGISTERS = 160
BAND_REGISTERS = 5
"""32 bands of 5 registers: a pair with similarity 0.8 agrees in none of them with a
probability of 3 in a million."""
MANTISSA_BITS = 10
ESTIMATE_MARGIN = 4.0
"""Standard errors by which an estimate may fall short before a pair is given up."""
_LOWER_BOUNDS = (np.arange(REGISTERS, dtype=object) * (1 << 64) // REGISTERS).astype(np.uint64)
_OWN_SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64))


def compress(minima: np.ndarray) -> np.ndarray:
    """16-bit registers of 64-bit minima: leading zeros, then the bits after the first one."""
    fraction, exponent = np.frexp(np.maximum(minima, np.uint64(1)).astype(np.float64))
    mantissa = ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64)
    zeros = np.clip(64 - exponent, 0, 63)
    return (zeros << MANTISSA_BITS | np.minimum(mantissa, (1 << MANTISSA_BITS) - 1)).astype(np.uint16)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Registers of a sorted non-empty shingle set. A bucket that no hash falls into takes
    the minimum of the whole set under a hash of its own."""
    at = np.searchsorted(shingles, _LOWER_BOUNDS)
    filled = np.append(at[1:], len(shingles)) > at
    minima = np.empty(REGISTERS, np.uint64)
    minima[filled] = (shingles[at[filled]] - _LOWER_BOUNDS[filled]) * np.uint64(REGISTERS)
    if not filled.all():
        minima[~filled] = mix(shingles[:, None] ^ _OWN_SEEDS[~filled]).min(axis=0)
    return compress(minima)


def estimated_similarity(equal_share: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less what unrelated
    registers share by chance: the same leading zeros (1/3) and mantissa."""
    chance = 1 / 3 / (1 << MANTISSA_BITS)
    return (equal_share - chance) / (1 - chance)


def least_estimate(similarity: float) -> float:
    return similarity - ESTIMATE_MARGIN * (similarity * (1 - similarity) / REGISTERS) ** 0.5


def sketch(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash, registers`` per document with text."""

    def run(batches):
        for batch in batches:
            counts, hashes, registers = [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                counts.append(len(shingles))
                order = np.arange(len(shingles), dtype=np.uint64)
                hashes.append(int(mix(shingles + mix(order)).sum(dtype=np.uint64).view(np.int64)))
                registers.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(hashes, pa.int64()), pa.array(registers, pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "registers"],
            )

    return documents.mapInArrow(
        run, "doc_id long, n_shingles long, set_hash long, registers binary"
    )


def band_keys(classes: DataFrame) -> DataFrame:
    """``class_id, band`` once per band: a hash of the band's number and registers."""

    def run(batches):
        bands = REGISTERS // BAND_REGISTERS
        factors = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)).reshape(bands, BAND_REGISTERS)
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16)
            rows = rows.reshape(-1, bands, BAND_REGISTERS).astype(np.uint64) + np.uint64(1)
            keys = mix((rows * factors).sum(axis=2, dtype=np.uint64)).view(np.int64)
            ids = np.repeat(batch.column(0).to_numpy(), bands)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel())], ["class_id", "band"])

    return classes.select("class_id", "registers").mapInArrow(run, "class_id long, band long")


def likely_links(members: DataFrame, similarity: float) -> DataFrame:
    """``a, b`` of classes whose registers suggest at least ``similarity``, as few as keep
    every bucket's likely pairs connected. ``members``: ``band, low, high, class_id, registers``."""
    least = least_estimate(similarity)

    def run(batches):
        found = []
        for group in groups_of(batches, 3):
            ids = group.column("class_id").to_numpy()
            rows = np.frombuffer(b"".join(group.column("registers").to_pylist()), np.uint16)
            rows = rows.reshape(len(ids), REGISTERS)
            parts = Parts(len(ids))
            for x in range(len(ids) - 1):
                equal = (rows[x + 1 :] == rows[x]).mean(axis=1)
                for y in np.flatnonzero(estimated_similarity(equal) >= least).tolist():
                    if parts.join(x, x + 1 + y):
                        found.append((ids[x], ids[x + 1 + y]))
            if len(found) > 10_000:
                yield link_rows(found)
                found = []
        yield link_rows(found)

    columns = members.select("band", "low", "high", "class_id", "registers")
    return columns.mapInArrow(run, "a long, b long").distinct()


def confirmed_links(members: DataFrame, similarity_percent: int, shingle_words: int) -> DataFrame:
    """``a, b`` of classes whose full shingle sets reach the similarity, as few as keep each
    cluster's true links connected. ``members``: ``cluster, low, high, class_id, text``.

    Pairs whose registers agree most are confirmed first; a pair that is already joined
    needs no confirmation. Only estimates below the margin are given up unread.
    """
    least = least_estimate(similarity_percent / 100)

    def run(batches):
        for group in groups_of(batches, 3):
            sets = list(shingle_sets(group.column("text"), shingle_words))
            filled = [k for k, s in enumerate(sets) if len(s)]
            if len(filled) < 2:
                continue
            ids, sets = group.column("class_id").to_numpy()[filled], [sets[k] for k in filled]
            rows = np.stack([signature(s) for s in sets])
            sizes = np.array([len(s) for s in sets])
            parts, found = Parts(len(ids)), []
            firsts, seconds, shares = [], [], []
            for x in range(len(ids) - 1):
                equal = (rows[x + 1 :] == rows[x]).mean(axis=1)
                near = np.minimum(sizes[x + 1 :], sizes[x]) * 100 >= similarity_percent * np.maximum(sizes[x + 1 :], sizes[x])
                y = np.flatnonzero(near & (estimated_similarity(equal) >= least))
                firsts.append(np.full(len(y), x))
                seconds.append(y + x + 1)
                shares.append(equal[y])
            order = np.argsort(-np.concatenate(shares), kind="stable")
            pairs = zip(np.concatenate(firsts)[order].tolist(), np.concatenate(seconds)[order].tolist())
            for x, y in pairs:
                if parts.find(x) == parts.find(y):
                    continue
                shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * shared >= similarity_percent * (sizes[x] + sizes[y] - shared):
                    parts.join(x, y)
                    found.append((ids[x], ids[y]))
            yield link_rows(found)

    columns = members.select("cluster", "low", "high", "class_id", "text")
    return columns.mapInArrow(run, "a long, b long").distinct()


FILTER_BITS = 1 << 26


def likely_among(rows: DataFrame, column: str, ids: DataFrame, id_column: str) -> DataFrame:
    """``rows`` whose ``column`` is among ``ids``, and a few others that share a bit with one.

    The bit map has a fixed size (8 MB), so it is broadcast however many ids there are; it
    spares most other rows the shuffle of the join that follows.
    """
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(FILTER_BITS)) + 1
    bits = (
        ids.select(place(id_column).alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits"))
    )
    position = F.bitmap_bit_position(place(column))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    is_set = F.expr("shiftright(cast(_byte as int), cast(_bit as int)) % 2 = 1")
    return (
        rows.withColumn("_bucket", F.bitmap_bucket_number(place(column)))
        .join(F.broadcast(bits), "_bucket")
        .withColumn("_byte", byte)
        .withColumn("_bit", position % 8)
        .where(is_set)
        .drop("_bucket", "_bits", "_byte", "_bit")
    )


def links_of_repeated_ids(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """``a, b`` of classes that hold different texts of one document."""
    several = sketches.groupBy("doc_id").agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
    texts = sketches.join(several, "doc_id").select("doc_id", "n_shingles", "set_hash").distinct()
    texts = texts.join(classes.drop("registers"), ["n_shingles", "set_hash"])
    first = texts.groupBy("doc_id").agg(F.min("class_id").alias("b"))
    return texts.join(first, "doc_id").select(F.col("class_id").alias("a"), "b").where("a != b")


def near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity_percent: int = 80
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``documents``.

    Documents are linked when the Jaccard similarity of their shingle sets is at least
    ``similarity_percent``; ``component_id`` is the smallest id reachable over links.
    Null and blank texts have no shingles and are components of their own; so is a row
    without an id, whose component is null. Rows that repeat an id are one document with
    several texts, and keep one row each.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(sketch(texts, shingle_words), f"{work}/sketches")
    with_id = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    same = ["n_shingles", "set_hash"]
    classes = materialize(
        with_id.groupBy(*same).agg(F.min("doc_id").alias("class_id"), F.max("registers").alias("registers")),
        f"{work}/classes",
    )
    bands = materialize(band_keys(classes), f"{work}/bands")
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    members = bands.join(shared, "band").join(classes.select("class_id", "registers"), "class_id")
    likely = likely_links(in_blocks(members, "band", "class_id", "size"), similarity_percent / 100)
    clusters = materialize(connected_components(likely, f"{work}/likely"), f"{work}/clusters").select(
        F.col("node").alias("class_id"), F.col("component").alias("cluster")
    )
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    clustered = likely_among(texts, "doc_id", clusters, "class_id").join(
        clusters.join(sizes, "cluster"), F.col("doc_id") == F.col("class_id")
    )
    links = confirmed_links(
        in_blocks(clustered.drop("doc_id"), "cluster", "class_id", "size"), similarity_percent, shingle_words
    )
    links = links.unionByName(links_of_repeated_ids(with_id, classes))
    joined = connected_components(links, f"{work}/confirmed")
    of_class = classes.select(*same, "class_id").join(
        joined.withColumnRenamed("node", "class_id"), "class_id", "left"
    )
    of_class = of_class.select(*same, F.coalesce("component", "class_id").alias("component"))
    return sketches.join(of_class, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )

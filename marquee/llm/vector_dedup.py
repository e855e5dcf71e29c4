"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes every vector to the signs of its projections on random directions,
sorts the vectors by these bits, and compares each with its neighbours in a window.
Vectors that are close share long prefixes of bits in some pass, so the union over the
passes joins them. Within the groups found in this way all links are then counted, in
blocks of bounded size and without listing a pair.

A pair at the least cosine of 0.93 differs in a projection's sign with a probability of
0.12, and nearer pairs less. The more vectors a label has, the longer the prefix that a
pair must share to meet in a window, so the number of passes follows from the size of the
largest label: all passes together miss the same small share of pairs at every size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import Parts, groups_of, in_blocks, link_rows
from marquee.llm.components import connected_components
from marquee.plans.workspace import materialize, new_work_dir

RECALL = 0.999
"""Expected share of isolated pairs at the least cosine that meet in some pass."""
LEAST_PASSES = 16
"""Enough to make up for windows that end with a partition."""
BITS = 62
WINDOW = 64
SEED = 5


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares stay in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows that can be compared: id and label known, components finite and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", finite)
        & F.exists("embedding", lambda x: x != 0)
    )


def passes_for(vectors: int, least_cosine: float, window: int = WINDOW, recall: float = RECALL) -> int:
    """Passes that find a pair at ``least_cosine`` among so many ``vectors`` of one label with
    a probability of ``recall``, if projections split the vectors evenly."""
    equal = 1 - math.acos(least_cosine) / math.pi
    met = equal**BITS
    for shared in range(BITS):
        # The two lie on either side of a boundary, each at an even chance among this many.
        reach = window * 2 ** (shared + 1) / max(vectors, 1)
        within = reach**2 / 2 if reach < 1 else 1 - max(2 - reach, 0) ** 2 / 2
        met += equal**shared * (1 - equal) * within
    if met >= recall:
        return LEAST_PASSES
    return max(LEAST_PASSES, math.ceil(math.log(1 - recall) / math.log(1 - met)))


def projection_keys(classes: DataFrame, passes: int, seed: int) -> DataFrame:
    """``pass, label, length, key, class_id, embedding``, one row per vector and pass."""

    def run(batches):
        directions = {}
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                rows = pa.Table.from_batches([batch]).filter(pa.array(lengths == length))
                if length not in directions:
                    random = np.random.default_rng([seed, length])
                    directions[length] = random.standard_normal((length, passes * BITS))
                for at in range(0, len(rows), 1024):
                    part = rows.slice(at, 1024)
                    bits = unit_rows(part.column("embedding")) @ directions[length] > 0
                    bits = bits.reshape(len(part), passes, BITS)
                    keys = bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
                    for k in range(passes):
                        named = part.select(["label", "length", "class_id", "embedding"])
                        named = named.add_column(0, "pass", pa.array(np.full(len(part), k, np.int32)))
                        yield from named.add_column(3, "key", pa.array(keys[:, k])).to_batches()

    kind = dict(classes.dtypes)
    schema = f"pass int, label {kind['label']}, length int, key long, class_id long, embedding {kind['embedding']}"
    return classes.select("label", "length", "class_id", "embedding").mapInArrow(run, schema)


def window_links(keys: DataFrame, least_cosine: float, window: int) -> DataFrame:
    """``a, b``: neighbours in sorted order with at least the cosine, as few as join the
    same vectors."""
    ordered = ["pass", "label", "length", "key", "class_id"]

    def run(batches):
        for group in groups_of(batches, 3):
            ids = group.column("class_id").to_numpy()
            rows, parts, found = unit_rows(group.column("embedding")), Parts(len(ids)), []
            for step in range(1, min(window, len(ids) - 1) + 1):
                near = np.einsum("ij,ij->i", rows[step:], rows[:-step]) >= least_cosine
                for x in np.flatnonzero(near).tolist():
                    if parts.join(x, x + step):
                        found.append((ids[x], ids[x + step]))
            yield link_rows(found)

    return (
        keys.repartitionByRange(*ordered)
        .sortWithinPartitions(*ordered)
        .select("pass", "label", "length", "class_id", "embedding")
        .mapInArrow(run, "a long, b long")
        .distinct()
    )


def count_links(members: DataFrame, least_cosine: float) -> DataFrame:
    """``class_id, linked``: per vector the number of others in its
    group with at least the cosine, copies counted. ``members`` comes from ``in_blocks``."""

    def run(batches):
        for group in groups_of(batches, 3):
            ids = group.column("class_id").to_numpy()
            copies, own = group.column("copies").to_numpy(), group.column("own").to_numpy()
            low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
            rows = unit_rows(group.column("embedding"))
            near = rows @ rows.T >= least_cosine
            np.fill_diagonal(near, False)
            if low != high:  # two blocks meet: pairs within a block are counted elsewhere
                near &= own[:, None] != own[None, :]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(near @ copies)], ["class_id", "linked"]
            )

    columns = members.select("component", "low", "high", "class_id", "copies", "own", "embedding")
    return (
        columns.mapInArrow(run, "class_id long, linked long")
        .groupBy("class_id")
        .agg(F.sum("linked").alias("linked"))
    )


def near_duplicate_vectors(
    vectors: DataFrame, least_cosine: float = 0.93, passes: int | None = None, window: int = WINDOW
) -> DataFrame:
    """``vec_id, n_links, component_id`` of every row of ``vectors`` (``vec_id, embedding,
    label``).

    Vectors are linked when their labels are equal and their cosine, in double precision,
    is at least ``least_cosine``. A vector that is null, empty, zero or not finite, or has
    no label, links with nothing. Rows alike in label and embedding are one class and are
    compared once. Vectors of different lengths are never linked. A row without an id has
    no links and no component. Without ``passes``, their number follows from the largest
    label.
    """
    work = new_work_dir(vectors.sparkSession, "near-vectors")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    same = ["label", "length", "vector_hash"]
    keyed = vectors.withColumn("length", F.size("embedding")).withColumn(
        "vector_hash", F.xxhash64("embedding")
    )
    classes = materialize(
        usable_vectors(keyed)
        .groupBy(*same)
        .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        f"{work}/classes",
    )
    if passes is None:
        largest = classes.groupBy("label", "length").count().agg(F.max("count")).first()[0]
        passes = passes_for(largest or 0, least_cosine, window)
    links = window_links(projection_keys(classes, passes, SEED), least_cosine, window)
    components = connected_components(links, f"{work}/links").withColumnRenamed("node", "class_id")
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    members = classes.join(components.join(sizes, "component"), "class_id")
    counts = count_links(in_blocks(members, "component", "class_id", "size"), least_cosine)
    found = (
        classes.drop("embedding")
        .join(components, "class_id", "left")
        .join(counts, "class_id", "left")
        .select(
            *same,
            F.coalesce("component", "class_id").alias("component"),
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    known = F.col("vec_id").isNotNull()
    return keyed.join(found, same, "left").select(
        "vec_id",
        F.when(known, F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(known, F.coalesce("component", "vec_id")).alias("component_id"),
    )

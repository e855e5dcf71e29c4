"""Mixing of document sources to target weights by Pareto order sampling.

Every source gets a target number of words. Whole copies of all its documents that
fit below the target are certain; the rest is filled with a sample. Each document
is ranked by its random odds divided by its inclusion odds (Rosén, "On sampling with
probability proportional to size", 1997), and documents are taken in rank order
until the words are used up. The draw is a hash of the document, so reruns agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

RANK_STEPS = 4096
"""Steps per unit of log odds in which words are summed before the exact cut."""


def word_count(text: Column) -> Column:
    """Words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Mix:
    """Weights repeat over the sources in code-point order, null last. Targets add up
    to ``share`` of all words and stop at ``max_copies`` times their source."""

    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5
    max_copies: int = 2
    seed: int = 17


def source_targets(sized: DataFrame, mix: Mix) -> DataFrame:
    """``source, source_size, target`` with one row per source of ``source, size``.

    What sources cannot take is shared again by weight among the others: sources fill
    up in the order of capacity per weight, and the first that is not filled, which has
    the highest level, sets the words per weight for all that remain. The windows run over one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    pattern = F.array(*[F.lit(float(w)) for w in mix.weights])
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = sources.select(
        "source",
        "source_size",
        F.element_at(pattern, (place % len(mix.weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(mix.max_copies)).alias("capacity"),
    )
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("capacity") / F.col("weight"), F.asc_nulls_last("source"))
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    used = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * mix.share - used("capacity")) / (
        F.sum("weight").over(everything) - used("weight")
    )
    sources = sources.withColumn("level", level)
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("capacity"), F.col("level"))
    return sources.withColumn("level", F.max(open_level).over(everything)).select(
        "source",
        "source_size",
        F.coalesce(F.least("capacity", F.col("level") * F.col("weight")), F.col("capacity")).alias(
            "target"
        ),
    )


def rank_score(draw: Column, preference: Column, share: Column) -> Column:
    """Log of the random odds over the inclusion odds; small scores are taken first.

    ``draw`` is a hash; the inclusion odds are those of the source's open share times
    the document's preference.
    """
    uniform = (F.shiftrightunsigned(draw, 11).cast("double") + 0.5) / float(1 << 53)
    return F.log(uniform / (1 - uniform)) - F.log(share / (1 - share) * preference)


def source_cuts(documents: DataFrame, mix: Mix) -> DataFrame:
    """Per source its target, certain ``whole`` copies, the ``open`` share that is
    sampled, and the rank (``cut_step``, ``cut_score``) up to which documents are taken.

    ``documents`` has ``source, size, draw, preference`` and is read more than once.
    Words are summed per rank step first; only the one step in which a source reaches
    its target is ordered row by row, so no source is ever sorted in one task.
    """
    part = F.col("target") / F.col("source_size")
    targets = (
        source_targets(documents, mix)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(part)).otherwise(0).cast("long"))
        .withColumn("open", F.when(F.col("source_size") > 0, part - F.col("whole")).otherwise(0.0))
    )
    ranked = _ranked(documents, targets.where(F.col("open") > 0))
    by_rank = Window.partitionBy("source").orderBy("step")
    steps = (
        ranked.groupBy("source", "step")
        .agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
        .withColumn("before", F.sum("words").over(by_rank) - F.col("words"))
        .where((F.col("before") < F.col("wanted")) & (F.col("before") + F.col("words") >= F.col("wanted")))
        .select(F.col("source").alias("cut_source"), F.col("step").alias("cut_step"), "before")
    )
    in_step = Window.partitionBy("cut_source").orderBy("score")
    cuts = (
        ranked.join(
            steps, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("step") == F.col("cut_step"))
        )
        .withColumn("middle", F.col("before") + F.sum("size").over(in_step) - F.col("size") / 2)
        .groupBy("cut_source", "cut_step")
        .agg(F.max(F.when(F.col("middle") <= F.col("wanted"), F.col("score"))).alias("cut_score"))
    )
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")


def _ranked(documents: DataFrame, targets: DataFrame) -> DataFrame:
    targets = targets.select(
        F.col("source").alias("of_source"),
        "open",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("wanted"),
    )
    score = rank_score(F.col("draw"), F.col("preference"), F.col("open"))
    return (
        documents.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("score", score)
        .select("source", "size", "score", "wanted", F.floor(F.col("score") * RANK_STEPS).alias("step"))
    )


def draw_of(id_column: Column, text: Column, seed: int) -> Column:
    """The random draw of a document: a hash of its id and text."""
    return F.xxhash64(F.lit(seed), id_column, text)


def size_preference(size: Column) -> Column:
    """Longer documents are somewhat likelier to be repeated than fragments."""
    return F.log2(size + 2.0)


def choose_copies(documents: DataFrame, cuts: DataFrame) -> DataFrame:
    """``documents`` (with ``source, size, draw, preference``) and, for each, its
    source's size and target and the ``copies`` that the mix takes.

    The cuts have one row per source, so the choice needs no shuffle of documents as
    long as that table is small enough to broadcast. Rows alike in id and text share
    their draw and are taken or left together. A source without words has the target 0
    and no copies.
    """
    cuts = cuts.withColumnRenamed("source", "of_source")
    joined = documents.join(cuts, F.col("source").eqNullSafe(F.col("of_source")))
    score = rank_score(F.col("draw"), F.col("preference"), F.col("open"))
    step = F.floor(score * RANK_STEPS)
    extra = (step < F.col("cut_step")) | (
        (step == F.col("cut_step")) & (score <= F.col("cut_score"))
    )
    copies = F.col("whole") + F.coalesce(extra, F.lit(False)).cast("long")
    return joined.withColumn("copies", copies).drop(
        "of_source", "whole", "open", "cut_step", "cut_score"
    )

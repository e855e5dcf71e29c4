"""From raw documents to tokens: the stages of a training-data pipeline.

Each stage takes what the one before it kept, and its result is written before the next
begins, so a stopped run loses one stage at most. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, languages, mixing, near_dedup, quality
from marquee.llm.queries import WORD_VOCABULARY, tokenizer_file
from marquee.plans.workspace import materialize, new_work_dir
from marquee.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with other names than ``text`` replaced by numbers, which no operator uses."""
    return docs.toDF(*[name if name == "text" else f"column {k}" for k, name in enumerate(docs.columns)])


def _named(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` of ``_numbered(docs)`` with the columns of ``docs`` again."""
    return rows.select(*[f"`{name}`" for name in _numbered(docs).columns]).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, null and empty ones among them, and those far from
    every language in ``lang``."""
    model = languages.fit_languages(docs, F.xxhash64("text"))
    found = languages.identify(_numbered(docs), model)
    return _named(found.where(~F.col("rejected")), docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are written unlike those labelled good. Null and empty texts are
    judged like others, as texts without any words."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return _named(quality.score_quality(_numbered(docs), model).where("good"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Each row is judged by its own text, whether or not its id is null or repeated. Of rows
    that are equal in id and text one stays.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), F.struct(*docs.columns).alias("document"))
    found = near_dedup.near_duplicates(keyed.select("doc_id", "document.text"))
    by_key = found.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("rows"))
    special = materialize(
        by_key.where((F.col("doc_id") != F.col("component_id")) | (F.col("rows") > 1)),
        new_work_dir(spark, "near-duplicate-keys"),
    )
    single = keyed.join(special.select("doc_id"), "doc_id", "left_anti")
    repeated = special.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    once = (
        near_dedup.likely_among(keyed, "doc_id", repeated, "doc_id")
        .join(repeated, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
    )
    return single.unionByName(once).select("document.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents until each source reaches its target number of words."""
    mix = mixing.Mix()
    size = mixing.word_count(F.col("text"))
    draw = mixing.draw_of(F.col("doc_id"), F.col("text"), mix.seed)
    columns = ["source", size.alias("size"), draw.alias("draw"), mixing.size_preference(size).alias("preference")]
    sizes = materialize(docs.select(*columns), new_work_dir(spark, "mix-sizes"))
    # Written, so that Spark knows its size, a row per source, before it plans the join.
    cuts = materialize(mixing.source_cuts(sizes, mix), new_work_dir(spark, "mix-cuts"))
    own = F.struct(*docs.columns).alias("document")
    chosen = mixing.choose_copies(docs.select(own, *columns), cuts).where("copies > 0")
    return chosen.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, token_ids`` of each document of the mix; null and empty texts have no tokens."""
    return bpe.encode_documents(docs, tokenizer_file(WORD_VOCABULARY).decode("utf-8"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_to_targets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the documents that pass all stages."""
    docs, work = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "pipeline")
    for place, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{work}/{place}")
    return docs

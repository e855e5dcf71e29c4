"""The operators of this package applied to whole tables.

Each function takes ``(spark, tables_dir)`` and returns one row per input row: the
operator's decisions and digests of its outputs. Rows keep their table's id column.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    archives,
    bpe,
    centroids,
    fingerprints,
    languages,
    mixing,
    near_dedup,
    quality,
    secrets,
    sharding,
    token_alignment,
    token_counts,
    vector_dedup,
)
from marquee.plans.workspace import materialize, new_work_dir
from marquee.sources.tables import read_table

SHARDS = 24
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes: ``taken``, with the
    document's ``size``, and its source's ``source_size`` and ``target``."""
    mix = mixing.Mix()
    size = mixing.word_count(F.col("text"))
    sized = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", size.alias("size"), mixing.draw_of(F.col("doc_id"), F.col("text"), mix.seed).alias("draw")
    )
    sized = materialize(sized, new_work_dir(spark, "mix-sizes"))
    sized = sized.withColumn("preference", mixing.size_preference(F.col("size")))
    cuts = materialize(mixing.source_cuts(sized, mix), new_work_dir(spark, "mix-cuts"))
    return mixing.choose_copies(sized, cuts).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def encode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens and of their decoding."""
    definition = tokenizer_file(WORD_VOCABULARY).decode("utf-8")
    return bpe.token_digests(read_table(spark, tables_dir, "documents"), definition)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles are at least 0.8 alike."""
    found = near_dedup.near_duplicates(
        read_table(spark, tables_dir, "documents"), shingle_words=4, similarity_percent=80
    )
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in it, with shards of near equal bytes.

    The map of slots is also written as it is after one more shard has joined;
    ``rebalanced_shard`` is the document's shard by then.
    """
    work = new_work_dir(spark, "shards")
    records = materialize(sharding.measured(read_table(spark, tables_dir, "documents")), f"{work}/records")
    records = materialize(sharding.assign_slots(records, SHARDS), f"{work}/slots")
    loads = materialize(sharding.slot_loads(records), f"{work}/loads")
    slot_map = materialize(sharding.new_slot_map(loads, SHARDS), f"{work}/map/version=1")
    slot_map = slot_map.withColumn("version", F.lit(1))
    rebalanced = materialize(
        sharding.rebalanced_slot_map(slot_map, loads, SHARDS + 1), f"{work}/map/version=2"
    ).select("virtual_slot", F.col("shard").alias("rebalanced_shard"))
    placed = sharding.place_records(records, slot_map)
    return placed.join(F.broadcast(rebalanced), "virtual_slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "rebalanced_shard",
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of vectors with equal labels and a cosine of at least 0.93."""
    found = vector_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into packaged web archives and read every record back."""
    work = new_work_dir(spark, "archives")
    pages = read_table(spark, tables_dir, "pages")
    rows = archives.pages_to_store(pages, F.col("html"))
    packages = materialize(archives.write_packages(rows, f"{work}/packages"), f"{work}/written")
    # With a number of its own, Spark doesn't merge the short list of packages into one task.
    readers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    positions = archives.record_positions(packages.repartition(readers, "package"))
    return archives.read_records(positions).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    pieces = token_counts.ranked_pieces(tokenizer_file(PIECE_VOCABULARY))
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), pieces)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the documents."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = quality.held_out(F.col("doc_id"))
    model = languages.fit_languages(documents.where(~held_out), F.xxhash64("text"))
    return languages.identify(
        documents.select("doc_id", held_out.alias("held_out"), "text"), model
    ).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learned from the labels of four fifths of the documents."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = quality.held_out(F.col("doc_id"))
    model = quality.fit_quality(documents.where(~held_out), read_table(spark, tables_dir, "labels"))
    scored = quality.score_quality(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select(
        "doc_id", "held_out", F.col("quality_score").alias("score"), F.col("good").cast("int").alias("predicted")
    )


def fingerprint_edited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    documents = read_table(spark, tables_dir, "documents")
    lexicon = fingerprints.fit_lexicon(documents)
    return fingerprints.fingerprint_edits(documents, lexicon, new_work_dir(spark, "fingerprints"))


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary line up in every document."""
    return token_alignment.score_links(
        read_table(spark, tables_dir, "documents"),
        tokenizer_file(BYTE_VOCABULARY).decode("utf-8"),
        tokenizer_file(PIECE_VOCABULARY),
        new_work_dir(spark, "token-alignment"),
    )


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster among eight, after ten rounds of exact k-means."""
    return centroids.cluster_vectors(
        read_table(spark, tables_dir, "embeddings"), new_work_dir(spark, "centroids")
    )


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and places of the secrets in every document; ``base_sha256`` covers those
    that the plain patterns find."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    plain = F.filter("spans", lambda s: s["kind"] != "literal")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(number, ("assign", "access", "hex")),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )

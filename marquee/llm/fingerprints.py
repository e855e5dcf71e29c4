"""I-Match fingerprints with randomised lexicon subsets.

Terms whose inverse document frequency lies in a band say best what a document is about:
the lexicon. A document with few of them is known by others as well, so that no single
word decides which terms count. A document's chosen terms, in sorted order, are hashed once for
each of several random subsets of the lexicon (Kolcz et al., "Improved robustness of
signature-based near-replica detection via lexicon randomization", 2004). Documents with
equal terms agree in all hashes, similar ones in some.

A subset tells similar documents apart only if it holds about one of their terms.
Subsets come in levels, each half as dense as the one before, and a fingerprint holds the
two levels that suit the document's number of terms.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.near_dedup import likely_among
from marquee.llm.tasks import small_batches
from marquee.llm.words import mix, text_slices, word_hashes
from marquee.plans.workspace import materialize

LEAST_SHARE, MOST_SHARE = 0.001, 0.1
"""The band: shares of all distinct texts that hold a term, for an inverse document frequency
from 2.3 to 6.9. At most 1000 times the mean number of terms of a text reach its lower
end, so the lexicon stays small however many documents there are."""
LEAST_TERMS = 8
"""Terms that a fingerprint holds at least, or three quarters of the document's if that is
more: a text that is half replaced by terms of the band still keeps some of its own."""
SUBSETS = 32
"""Lexicon subsets per level."""

_SEEDS = mix(np.arange(1, SUBSETS + 1, dtype=np.uint64) * np.uint64(0x51ED2701))


def term_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct word hashes of each text."""
    for _, data, offsets in text_slices(column):
        words, begins = word_hashes(data, offsets)
        for start, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
            yield np.unique(words[start:end])


@dataclass(frozen=True)
class Lexicon:
    terms: np.ndarray  # sorted hashes of the terms in the band and of more common ones
    texts: np.ndarray  # how many distinct texts hold each
    most: float  # upper end of the band


def fit_lexicon(
    documents: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE
) -> Lexicon:
    """Terms of all distinct texts of ``documents``, without those rarer than the band.

    Terms are counted over all rows, and what further copies of a text added is taken off
    again, so that only texts with copies are shuffled.
    """

    def run(batches):
        held, size = [], 0

        def counted():
            terms, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "texts"]
            )

        for batch in batches:
            for terms in term_sets(batch.column(0)):
                held.append(terms)
                size += len(terms)
                if size > 2_000_000:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    def take_off(batches):
        for batch in batches:
            for terms, further in zip(term_sets(batch.column(0)), batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.array(np.full(len(terms), -further))], ["term", "texts"]
                )

    texts = documents.where(F.col("text").isNotNull()).select("text")
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    keys = keyed.groupBy("text_key").agg(F.count("*").alias("rows"))
    total = keys.count()
    copied = likely_among(keyed, "text_key", keys.where(F.col("rows") > 1), "text_key")
    copied = copied.groupBy("text").agg((F.count("*") - 1).alias("further")).where(F.col("further") > 0)
    found = (
        texts.mapInArrow(run, "term long, texts long")
        .unionByName(copied.mapInArrow(take_off, "term long, texts long"))
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"))
        .where(F.col("texts") >= least_share * total)
        .toArrow()
    )
    terms = found["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return Lexicon(terms[order], found["texts"].to_numpy()[order], most_share * total)


def chosen_terms(terms: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """The terms that lie in the band, filled up to three quarters of all ``terms``.

    More common terms, the rarest first, and terms too rare for the lexicon fill up in
    turn. Both have the same order in all documents, so similar ones choose similar terms.
    """
    texts = np.zeros(len(terms), np.int64)
    if len(lexicon.terms):
        at = np.minimum(np.searchsorted(lexicon.terms, terms), len(lexicon.terms) - 1)
        texts = np.where(lexicon.terms[at] == terms, lexicon.texts[at], 0)
    chosen = (texts > 0) & (texts <= lexicon.most)
    missing = max(LEAST_TERMS, (3 * len(terms) + 3) // 4) - np.count_nonzero(chosen)
    if missing > 0:
        common, rare = np.flatnonzero(texts > lexicon.most), np.flatnonzero(texts == 0)
        common = common[np.argsort(texts[common], kind="stable")]
        turn = np.concatenate([np.arange(len(common)), np.arange(len(rare)) + 0.5])
        chosen[np.concatenate([common, rare])[np.argsort(turn)[:missing]]] = True
    return terms[chosen]


def fingerprint(terms: np.ndarray, lexicon: Lexicon, text: str = "") -> str:
    """``level:hashes`` for two neighbouring levels, 4 hex digits per subset; a subset without
    any of the document's terms has ``----``.

    A document without terms is known by its exact text, so that fingerprints of different
    texts never agree for lack of terms.
    """
    terms = chosen_terms(terms, lexicon)
    if not len(terms):
        digest = hashlib.sha256(text.encode("utf-8")).digest()
        terms = np.frombuffer(digest[:8], np.uint64)
    places = mix(terms[:, None] ^ _SEEDS)
    values = mix(places + np.uint64(1))
    parts, level = [], len(terms).bit_length() - 1
    for dense in (level, level + 1):
        members = places >> np.uint64(64 - dense) == 0 if dense else np.ones(places.shape, bool)
        hashes = mix(np.where(members, values, np.uint64(0)).sum(axis=0, dtype=np.uint64)) & np.uint64(0xFFFF)
        parts.append(f"{dense}:" + "".join(
            f"{h:04x}" if filled else "----" for h, filled in zip(hashes.tolist(), members.any(axis=0).tolist())
        ))
    return "|".join(parts)


def likeness(one: str, other: str) -> float:
    """Share of lexicon subsets, of those with terms of either document, whose hashes agree.
    Fingerprints without a common level differ widely in their number of terms: 0."""
    if one == other:
        return 1.0
    ones, others = (dict(part.split(":") for part in f.split("|")) for f in (one, other))
    same = used = 0
    for level in ones.keys() & others.keys():
        a, b = ones[level], others[level]
        for k in range(0, len(a), 4):
            x, y = a[k : k + 4], b[k : k + 4]
            used += x != "----" or y != "----"
            same += x == y != "----"
    return same / used if used else 0.0


def fingerprint_documents(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, fingerprint`` of every whole text; a null text counts as empty."""

    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            prints = [
                fingerprint(terms, lexicon, "" if len(terms) else texts[k].as_py() or "")
                for k, terms in enumerate(term_sets(texts))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint string")


# Robustness against edits --------------------------------------------------------

EDITED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def _prints_of(texts: list[str], lexicon: Lexicon) -> list[str]:
    found = term_sets(pa.array(texts, pa.large_string()))
    return [fingerprint(terms, lexicon, text) for terms, text in zip(found, texts)]


def _edited_rows(neighbours: list[tuple], lexicon: Lexicon) -> list[tuple]:
    """Rows of EDITED for ``(doc_id, text, fingerprint, next text, its fingerprint)``."""
    halves = [len(text) // 2 for _, text, *_ in neighbours]
    edited = [n[1][: len(n[1]) - half] + n[3][:half] for n, half in zip(neighbours, halves)]
    return [
        (
            doc_id, len(text), hashlib.sha256(new.encode("utf-8")).hexdigest(), own, new_print,
            likeness(own, new_print), likeness(own, next_print),
        )
        for (doc_id, text, own, _, next_print), new, new_print in zip(neighbours, edited, _prints_of(edited, lexicon))
    ]


def fingerprint_edits(documents: DataFrame, lexicon: Lexicon, work_dir: str) -> DataFrame:
    """EDITED: how far fingerprints survive an edit that replaces the last half of each text
    by the beginning of the next document's, in ascending order of ``doc_id``.

    After the last document comes the first. Rows without an id come last; rows alike in id
    are ordered by a hash of the text. Documents are dealt by ranges of ids, and each
    task walks through its range; only the ends of the ranges are joined afterwards. Texts
    are shuffled compressed.
    """
    names = [part.split()[0] for part in EDITED.split(", ")]
    schema = EDITED + ", part int, edge string, edge_id long, text string"

    def table(rows, edges=()):
        width = len(names)
        rows = [(*row, None, None, None, None) for row in rows]
        rows += [(*[None] * width, *edge) for edge in edges]
        columns = list(zip(*rows)) or [[]] * (width + 4)
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.int32(), pa.string(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], [*names, "part", "edge", "edge_id", "text"]
        )

    def pack(batches):
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = pa.array([compress((t or "").encode("utf-8")) for t in batch.column(2).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed], ["doc_id", "text_key", "packed"])

    def walk(batches):
        held, part = None, None
        decompress = zstandard.ZstdDecompressor().decompress
        unpack = lambda data: decompress(data).decode("utf-8")
        for batch in batches:
            for few in small_batches(batch, 32):
                texts, edges = [unpack(t) for t in few.column(1).to_pylist()], []
                if held is None:
                    part = few.column(2)[0].as_py()
                    edges.append((part, "first", None, texts[0]))
                row = [held] if held else []
                row += zip(few.column(0).to_pylist(), texts, _prints_of(texts, lexicon))
                rows = _edited_rows([(*own, *following[1:]) for own, following in zip(row, row[1:])], lexicon)
                held = row[-1]
                yield table(rows, edges)
        if held:
            yield table([], [(part, "last", held[0], held[1])])

    order = [F.asc_nulls_last("doc_id"), "text_key"]
    walked = materialize(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
        .mapInArrow(pack, "doc_id long, text_key long, packed binary")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "packed", F.spark_partition_id().alias("part"))
        .mapInArrow(walk, schema),
        f"{work_dir}/walked",
    )
    firsts = walked.where(F.col("edge") == "first").select("part", F.col("text").alias("following"))
    parts = firsts.select("part")  # one row per range
    following = F.coalesce(
        F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy())
    )
    pairs = (
        walked.where(F.col("edge") == "last")
        .select("part", "edge_id", "text")
        .join(parts.select("part", following.alias("next_part")), "part")
        .join(firsts.withColumnRenamed("part", "next_part"), "next_part")
        .select("edge_id", "text", "following")
    )

    def join_ends(batches):
        for batch in batches:
            ids, texts, following = (column.to_pylist() for column in batch.columns)
            prints = _prints_of(texts, lexicon), _prints_of(following, lexicon)
            rows = _edited_rows(list(zip(ids, texts, prints[0], following, prints[1])), lexicon)
            yield table(rows).select(names)

    return walked.where(F.col("edge").isNull()).select(*names).unionByName(pairs.mapInArrow(join_ends, EDITED))

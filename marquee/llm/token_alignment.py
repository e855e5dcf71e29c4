"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

A byte-level vocabulary (A) and a sentence-piece vocabulary (B) cut the same bytes
differently. Wherever an A token and a B token end at the same byte, the text is cut
into groups, and those two tokens are linked. Most groups are one A token and one B
token of equal bytes. They follow from an array, made once, that maps each A id to the
B id with its bytes, so they are counted in vectors as long as the vocabulary. Only the
links of other groups are counted as pairs in a shuffle.

Both tokenizers begin a new token at a space between two letters, so very long texts are
encoded in parts that are cut there.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marquee.llm.bpe import byte_letters
from marquee.llm.tasks import small_batches
from marquee.plans.workspace import materialize

BLOCK_LETTERS = 4_000_000
"""Letters of text whose pairs are numbered together; a longer document is a block of its own."""
PART_LETTERS = 100_000
"""Letters that are encoded at once; a longer text is cut at the next space between letters."""

_CUT = re.compile(r" (?=\S)(?<=\S )")
_LONG_SPACE = re.compile(r"\s{5000}")
_B_BITS = 32

# How a byte-level vocabulary splits a text before it merges bytes.
_BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Alignment(NamedTuple):
    """A text's numbers of tokens, its groups as text, the A ids of its one-to-one groups of
    equal bytes, and the links of its other groups (A id and B id in one number)."""

    n_a: int
    n_b: int
    groups: bytes
    equal: np.ndarray
    links: np.ndarray


class Aligner:
    """Aligns texts under a byte-level vocabulary file (A) and a sentence-piece model (B)."""

    def __init__(self, byte_level: str, piece_model: bytes):
        self._definition, self._patient = byte_level, None
        a_bytes, special = _byte_level_tokens(byte_level)
        ranks = {token: i for i, token in enumerate(a_bytes) if i not in special}
        self._a = tiktoken.Encoding("A", pat_str=_BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=piece_model)
        b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode("utf-8")
            for i, piece in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))
        ]
        self._a_bytes, self._b_bytes = np.array(a_bytes, object), np.array(b_bytes, object)
        self._a_lengths, self._b_lengths = (np.array(list(map(len, tokens))) for tokens in (a_bytes, b_bytes))
        self._a_texts, self._b_texts = _texts(len(a_bytes), "|"), _texts(len(b_bytes), ";")
        self.pieces = len(b_bytes)
        self.same_bytes = self._identity_map()

    def _identity_map(self) -> np.ndarray:
        """For each A id the B id with the same bytes, or -1. A letter that is a piece of its
        own is never spelled as a byte, so pieces take precedence over bytes."""
        by_bytes: dict[bytes, int] = {}
        for i in sorted(range(len(self._b_bytes)), key=self._b.is_byte):
            if not (self._b.is_control(i) or self._b.is_unknown(i)):
                by_bytes.setdefault(self._b_bytes[i], i)
        return np.array([by_bytes.get(token, -1) for token in self._a_bytes], np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of a space and ``text`` under A, and of ``text`` under B, which adds the space."""
        a, b, at = [], [], 0
        while at < len(text):
            cut = _CUT.search(text, at + PART_LETTERS)
            part = text[at : cut.start()] if cut else text[at:]
            a += self._encode_a(" " + part)
            b += self._b.encode(part)
            at = cut.end() if cut else len(text)
        return np.array(a, np.int64), np.array(b, np.int64)

    def _encode_a(self, text: str) -> list[int]:
        """The faster encoder runs out of stack on very long white space."""
        if not _LONG_SPACE.search(text):
            return self._a.encode_ordinary(text)
        if self._patient is None:
            self._patient = Tokenizer.from_str(self._definition)
            self._patient.encode_special_tokens = True
        return self._patient.encode(text, add_special_tokens=False).ids

    def align(self, text: str | None) -> Alignment:
        """The alignment of a whole text. A text that is null, empty or changed by a tokenizer
        has no tokens."""
        a, b = self.encode(text or "")
        own = b" " + text.encode("utf-8") if text else b""
        if b"".join(self._a_bytes[a]) != own or b"".join(self._b_bytes[b]) != own:
            a = b = np.zeros(0, np.int64)
        a_ends, b_ends = np.cumsum(self._a_lengths[a]), np.cumsum(self._b_lengths[b])
        nearest = np.searchsorted(a_ends, b_ends)
        b_last = np.flatnonzero(a_ends[nearest] == b_ends)
        a_last = nearest[b_last]
        a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        single = (a_sizes == 1) & (b_sizes == 1)
        last_a, last_b = a[a_last], b[b_last]
        equal = single & (self.same_bytes[last_a] == last_b)
        return Alignment(
            len(a), len(b), self._listed(a, b, a_sizes, b_sizes), last_a[equal], (last_a << _B_BITS | last_b)[~equal]
        )

    def _listed(self, a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> bytes:
        """Groups as ``a1,a2|b1;a3|b2,b3``, from their numbers of tokens."""
        listed = np.empty(len(a) + len(b), object)
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        listed[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = self._a_texts[0][a]
        listed[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = self._b_texts[0][b]
        listed[a_ends + b_ends - b_sizes - 1] = self._a_texts[1][a[a_ends - 1]]
        listed[a_ends + b_ends - 1] = self._b_texts[1][b[b_ends - 1]]
        return b"".join(listed.tolist()).removesuffix(b";")


def _texts(ids: int, last: str) -> tuple[np.ndarray, np.ndarray]:
    """Each id in decimal, followed by a comma, and followed by ``last``."""
    return tuple(np.array([f"{i}{sign}".encode() for i in range(ids)], object) for sign in (",", last))


def _byte_level_tokens(byte_level: str) -> tuple[list[bytes], set[int]]:
    """The bytes of each A id, from the letters that the vocabulary file spells them with, and
    the ids of special tokens, which no text has."""
    file = json.loads(byte_level)
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    special = {token["content"]: token["id"] for token in file["added_tokens"]}
    ids = file["model"]["vocab"] | special
    tokens = [b""] * (max(ids.values(), default=-1) + 1)
    for token, i in ids.items():
        tokens[i] = token.encode("utf-8") if token in special else bytes(map(byte_of.__getitem__, token))
    return tokens, set(special.values())


def align_documents(documents: DataFrame, byte_level: str, piece_model: bytes, id_column: str = "doc_id") -> DataFrame:
    """The alignment of every whole text, in blocks of documents.

    Per block: ``documents`` with their id, numbers of tokens, one-to-one groups and other
    groups, and the SHA-256 of their groups; ``equal``, the A ids of all one-to-one groups;
    ``pairs``, the distinct links of the other groups, with ``times``; and ``links``, the
    place in ``pairs`` of each. Rows keep their id, also when it is null or repeated.
    """
    id_kind = documents.schema[id_column].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, piece_model)
        block = _Block(TaskContext.get().partitionId())
        for batch in batches:
            for part in small_batches(batch):
                for key, text in zip(part.column(0), part.column(1)):
                    text = text.as_py()
                    block.add(key.as_py(), aligner.align(text))
                    block.letters += len(text or "")
                    if block.letters >= BLOCK_LETTERS:
                        yield block.take(schema)
        if block.rows:
            yield block.take(schema)

    row = pa.struct(
        [("id", documents.select(id_column).limit(0).toArrow().schema.field(0).type)]
        + [(name, pa.int64()) for name in ("n_a", "n_b", "n_equal", "n_other")]
        + [("groups_sha256", pa.string())]
    )
    schema = pa.schema(
        [
            ("block", pa.int64()),
            ("documents", pa.list_(row)),
            ("equal", pa.list_(pa.int32())),
            ("pairs", pa.list_(pa.int64())),
            ("times", pa.list_(pa.int64())),
            ("links", pa.list_(pa.int32())),
        ]
    )
    return documents.select(id_column, "text").mapInArrow(
        align,
        f"block long, documents array<struct<id:{id_kind},n_a:long,n_b:long,n_equal:long,n_other:long,"
        "groups_sha256:string>>, equal array<int>, pairs array<long>, times array<long>, links array<int>",
    )


class _Block:
    """Documents of one task that are written as one row."""

    def __init__(self, task: int):
        self._next = task << 32
        self._clear()

    def _clear(self) -> None:
        self.letters = 0
        self.rows: list[dict] = []
        self._equal: list[np.ndarray] = []
        self._pairs: list[np.ndarray] = []

    def add(self, key, aligned: Alignment) -> None:
        a, b, groups, equal, links = aligned
        digest = hashlib.sha256(groups).hexdigest() if groups else ""
        self.rows.append(
            {"id": key, "n_a": a, "n_b": b, "n_equal": len(equal), "n_other": len(links), "groups_sha256": digest}
        )
        self._equal.append(equal.astype(np.int32))
        self._pairs.append(links)

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        pairs, links, times = np.unique(np.concatenate(self._pairs), return_inverse=True, return_counts=True)
        columns = [self._next, self.rows, np.concatenate(self._equal), pairs, times, links.astype(np.int32)]
        self._next += 1
        self._clear()
        return pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(columns, schema)], schema=schema)


def count_equal(blocks: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each A id is a one-to-one group.

    Each task adds up one vector; what reaches the driver is one number for each id of the
    vocabulary, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(vocabulary, np.int64)
        for batch in batches:
            times += np.bincount(batch.column(0).flatten().to_numpy(), minlength=vocabulary)
        ids = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(times[ids])], ["a", "times"])

    total = np.zeros(vocabulary, np.int64)
    for a, times in blocks.select("equal").mapInArrow(count, "a long, times long").groupBy("a").agg(F.sum("times")).collect():
        total[a] = times
    return total


def score_links(documents: DataFrame, byte_level: str, piece_model: bytes, work_dir: str, id_column: str = "doc_id") -> DataFrame:
    """Per document its numbers of A tokens, B tokens, groups and links, how many links are
    the most frequent of their B id (``n_best``, ties included), the sum of its links'
    counts over the corpus (``count_sum``) and the SHA-256 of its groups.

    A group has one link, between the two tokens that end it. Documents without tokens have
    zeros and an empty ``groups_sha256``.
    """
    aligner = Aligner(byte_level, piece_model)
    same_bytes, pieces = aligner.same_bytes, aligner.pieces
    aligned = align_documents(documents, byte_level, piece_model, id_column)
    blocks = materialize(aligned, f"{work_dir}/blocks", large_rows=True)
    equal = count_equal(blocks, len(same_bytes))
    links = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "link")).select(
        "block", "place", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    counts = materialize(links.groupBy("pair").agg(F.sum("times").alias("total")), f"{work_dir}/pairs")

    # One number for each B id, so its size doesn't grow with the corpus.
    best = np.zeros(pieces, np.int64)
    np.maximum.at(best, same_bytes[same_bytes >= 0], equal[same_bytes >= 0])
    piece = F.col("pair").bitwiseAND((1 << _B_BITS) - 1)
    for b, total in counts.groupBy(piece).agg(F.max("total")).collect():
        best[b] = max(best[b], total)

    totals = links.join(counts, "pair").groupBy("block").agg(F.collect_list(F.struct("place", "total")).alias("totals"))
    is_best = np.where(same_bytes >= 0, equal == best[same_bytes], False)
    row = blocks.schema["documents"].dataType.elementType
    names = [id_column, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                docs, own_equal, pairs, own_links, found = (column.slice(k, 1).flatten() for column in batch.columns)
                total = np.zeros(len(pairs), np.int64)
                total[found.field("place").to_numpy()] = found.field("total").to_numpy()
                wins = total == best[pairs.to_numpy() & ((1 << _B_BITS) - 1)]
                a, other = own_equal.to_numpy(), own_links.to_numpy()
                n_equal, n_other = (docs.field(name).to_numpy() for name in ("n_equal", "n_other"))
                groups = pa.array(n_equal + n_other)
                columns = [
                    *(docs.field(name) for name in ("id", "n_a", "n_b")),
                    groups,
                    groups,
                    pa.array(_sums(is_best[a], n_equal) + _sums(wins[other], n_other)),
                    pa.array(_sums(equal[a], n_equal) + _sums(total[other], n_other)),
                    docs.field("groups_sha256"),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    return (
        blocks.join(totals, "block", "left")
        .select("documents", "equal", "pairs", "links", F.coalesce("totals", F.array().cast(totals.schema["totals"].dataType)))
        .mapInArrow(
            score,
            f"`{id_column}` {row['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
            "n_best long, count_sum long, groups_sha256 string",
        )
    )


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` with the given lengths."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(lengths)
    return sums[ends] - sums[ends - lengths]

"""Token counts under a unigram vocabulary, by dynamic programming over a shared trie.

A word's best segmentation has the highest sum of piece scores. The best score of a
prefix depends on the prefix alone, so distinct words go into one trie, and each node
computes its forward score once for all words below it. The node where a word ends
holds its number of tokens.
"""

from __future__ import annotations

import functools
import math

import pyarrow as pa
from pyspark.sql import DataFrame

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
"""How far below the worst piece a letter outside the vocabulary scores."""
MAX_NODES = 400_000
"""Trie nodes that a task holds; beyond this it starts anew."""


def ranked_pieces(model: bytes) -> dict[str, float]:
    """Pieces of a sentencepiece model with their log probabilities.

    A unigram model states them. A merge-ranked one has ranks only, as whole numbers that fall, and
    they are taken by Zipf's law: the probability falls with the rank.
    """
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = {}
    for i in range(processor.get_piece_size()):
        if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i)):
            pieces[processor.id_to_piece(i)] = processor.get_score(i)
    if all(map(float.is_integer, pieces.values())):
        pieces = {piece: -math.log(2.0 - score) for piece, score in pieces.items()}
    return pieces


class SharedTrie:
    """Token counts of words; a letter outside the vocabulary is one token per UTF-8 byte."""

    def __init__(self, pieces: dict[str, float]):
        self._pieces = pieces
        self._longest = max(map(len, pieces), default=1)
        self._unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self._clear()

    def _clear(self) -> None:
        self._next: dict[tuple[int, str], int] = {}
        self._score, self._tokens = [0.0], [0]

    def insert(self, word: str) -> int:
        """Add ``word`` and return its number of tokens."""
        if len(self._score) > MAX_NODES:
            self._clear()
        node, path = 0, [0]
        for end, letter in enumerate(word, 1):
            child = self._next.get((node, letter))
            if child is None:
                child = self._next[node, letter] = len(self._score)
                score, tokens = self._forward(word, end, path)
                self._score.append(score)
                self._tokens.append(tokens)
            path.append(child)
            node = child
        return self._tokens[node]

    def _forward(self, word: str, end: int, path: list[int]) -> tuple[float, int]:
        """Best score and its tokens for ``word[:end]``, from those of its prefixes."""
        best, tokens = -math.inf, 0
        for start in range(max(0, end - self._longest), end):
            piece = self._pieces.get(word[start:end])
            if piece is not None and self._score[path[start]] + piece > best:
                best, tokens = self._score[path[start]] + piece, self._tokens[path[start]] + 1
        if word[end - 1] not in self._pieces:
            last = path[end - 1]
            if self._score[last] + self._unknown > best:
                size = len(word[end - 1].encode("utf-8"))
                best, tokens = self._score[last] + self._unknown, self._tokens[last] + size
        return best, tokens


class _Counts(dict):
    """Tokens of the words seen so far."""

    def __init__(self, trie: SharedTrie):
        self._trie = trie

    def __missing__(self, word: str) -> int:
        count = self._trie.insert(WORD_START + word)
        if len(self) >= MAX_NODES:
            self.clear()
        self[word] = count
        return count


@functools.lru_cache(maxsize=1)
def _counts(pieces: tuple[tuple[str, float], ...]) -> _Counts:
    return _Counts(SharedTrie(dict(pieces)))


def count_tokens(documents: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every whole text; null texts have none of either.

    Words are runs without white space, each with a leading word start. ``pieces`` is a
    vocabulary of fixed size and travels with the tasks.
    """
    table = tuple(pieces.items())

    def run(batches):
        counts = _counts(table)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                words = [(text or "").split() for text in part.column(1).to_pylist()]
                totals = [sum(map(counts.__getitem__, w)) for w in words]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(w) for w in words], pa.int64()), pa.array(totals, pa.int64())],
                    ["doc_id", "n_words", "n_tokens"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_tokens long")

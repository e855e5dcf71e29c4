"""Exact byte-pair encoding by backtracking over longest token matches, and decoding.

A token sequence is what the merges produce if and only if every token, and every
pair of neighbours, comes out of the merges unchanged. An Aho-Corasick automaton
finds all tokens in a word in one pass. The encoder takes the longest one that is
compatible with the token before it and steps back where none fits; a position
that proved impossible is never tried again, so a word takes linear time.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import unicodedata
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import normalizers

from marquee.llm.tasks import Remembered, small_batches

WORD_END = "</w>"
_COMPOSED = normalizers.NFC()
_END = "\uffff"
"""One letter in place of the word end, which no text can spell out of other letters."""

REMEMBERED = 200_000
"""Words, and token pairs, that a task remembers from those it met lately."""

# White space as the vocabulary's word pattern understands it.
_SPACE = r"\t-\r \x85\xa0  -     　"
_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in printable}
    for b in range(256):
        letters.setdefault(b, chr(0x100 + len(letters) - len(printable)))
    return [letters[b] for b in range(256)]


def _marked(token: str) -> str:
    return token.removesuffix(WORD_END) + _END if token.endswith(WORD_END) else token


class WordBpe:
    """Encoder and decoder for a byte-level vocabulary with word ends, lower case.

    ``definition`` is the JSON text of the vocabulary file: tokens, merges in order of
    rank, and special tokens, which are recognized in the raw text.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)
        tokens: dict[str, int] = model["model"]["vocab"]
        merges = model["model"]["merges"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in merges)
        self._ranks = {tuple(map(_marked, pair)): rank for rank, pair in enumerate(pairs)}
        self._halves = {left + right: (left, right) for left, right in self._ranks}
        self._ids = {_marked(t): i for t, i in tokens.items()}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self._special = special
        self._split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        # The decoder's table: all token texts in one string, and where each begins.
        by_id = {i: t for t, i in (tokens | special).items()}
        texts = [by_id.get(i, "") for i in range(max(by_id, default=-1) + 1)]
        self._text = "".join(texts)
        self._offsets = [0]
        for text in texts:
            self._offsets.append(self._offsets[-1] + len(text))
        self._letters = byte_letters()
        self._matches = ahocorasick.Automaton()
        for token in self._ids:
            self._matches.add_word(token, token)
        self._matches.make_automaton()
        self._edges = Remembered(self, "edge", REMEMBERED)
        self._shorter = Remembered(self, "shorter", REMEMBERED)
        self._compatible = Remembered(self, "compatible", REMEMBERED)
        self._words = Remembered(self, "word_ids", REMEMBERED)

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text by applying the merges one by one."""
        parts = list(text.removesuffix(_END))
        if text.endswith(_END):
            parts[-1] += _END
        while len(parts) > 1:
            pairs = zip(parts, parts[1:])
            rank, at = min((self._ranks.get(p, len(self._ranks)), i) for i, p in enumerate(pairs))
            if rank == len(self._ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, key: tuple[str, int]) -> list[tuple[str, float]]:
        """The parts that lie at one end of a token while it is merged, largest first, each
        with the rank of the merge that uses it up. The key is the token and its end: 0 for
        the front, 1 for the back."""
        (token, side), parts, used_up = key, [], math.inf
        while True:
            parts.append((token, used_up))
            if token not in self._halves:
                return parts
            used_up = self._ranks[self._halves[token]]
            token = self._halves[token][side]

    def shorter(self, token: str) -> str:
        """The longest other token that ``token`` begins with; empty if there is none."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self._ids), "")

    def compatible(self, pair: tuple[str, str]) -> bool:
        """Whether the merges leave a token as it is right after another ("": at the start).

        They don't if two parts that meet at the border are merged before either is used
        up; of equal merges the leftmost comes first.
        """
        before, token = pair
        if not before:
            return self.merged(token) == [token]
        fronts = self._edges[token, 0]
        for back, back_used in self._edges[before, 1]:
            for front, front_used in fronts:
                merge = self._ranks.get((back, front))
                if merge is not None and merge < back_used and merge <= front_used:
                    return False
        return self._compatible["", token]

    def encode_word(self, word: str) -> list[str]:
        """Tokens of one word of the split text, the last one marked with its end."""
        if word.isascii() and word.isprintable():
            letters = word + _END
        else:
            letters = "".join([self._letters[b] for b in word.encode("utf-8")]) + _END
        # Mostly the longest match at every step is compatible throughout.
        taken, before, at = [], "", 0
        for end, token in self._matches.iter_long(letters):
            if end - at + 1 != len(token) or not self._compatible[before, token]:
                return self._backtrack(letters, taken, at)
            taken.append(token)
            before, at = token, end + 1
        return taken if at == len(letters) else self._backtrack(letters, taken, at)

    def _backtrack(self, letters: str, taken: list[str], at: int) -> list[str]:
        """Complete ``taken``, which spells the letters before ``at``."""
        impossible = set()
        while at < len(letters):
            # The longest token here, if there is one, is the first match from here on.
            end, token = next(self._matches.iter_long(letters, at), (at, ""))
            token = token if end - at + 1 == len(token) else ""
            before = taken[-1] if taken else ""
            while True:
                if token and at + len(token) not in impossible and self._compatible[before, token]:
                    taken.append(token)
                    at += len(token)
                    break
                if token:
                    token = self._shorter[token]
                    continue
                if not taken:
                    raise ValueError(f"the vocabulary cannot spell {letters!r}")
                impossible.add(at)
                token = taken.pop()
                at -= len(token)
                before = taken[-1] if taken else ""
                token = self._shorter[token]
        return taken

    def word_ids(self, word: str) -> tuple[int, ...]:
        return tuple([self._ids[token] for token in self.encode_word(word)])

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for k, part in enumerate(self._split.split(text) if self._split else [text]):
            if k % 2:
                ids.append(self._special[part])
                continue
            if not part.isascii():
                if not unicodedata.is_normalized("NFC", part):
                    part = _COMPOSED.normalize_str(part)
                # Lower case letter by letter: the last sigma of a word is no exception.
                part = part.replace("Σ", "σ")
            ids += chain.from_iterable(map(self._words.__getitem__, _WORDS.findall(part.lower())))
        return ids

    def decode(self, ids: list[int]) -> str:
        """Token texts by their offsets, joined by spaces."""
        text, offsets = self._text, self._offsets
        return " ".join([text[offsets[i] : offsets[i + 1]] for i in ids])

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, and SHA-256 of the ids and of the decoded text."""
        ids = self.encode(text)
        listed, decoded = " ".join(map(str, ids)), self.decode(ids)
        return len(ids), *(hashlib.sha256(s.encode("utf-8")).hexdigest() for s in (listed, decoded))


def encode_documents(documents: DataFrame, definition: str, id_column: str = "doc_id") -> DataFrame:
    """``id, token_ids`` of every whole text; a null text has no tokens.

    ``definition`` is the vocabulary file's text; it travels with the tasks, so the
    file has to exist on the driver only.
    """
    kind = documents.schema[id_column].dataType.simpleString()

    def encode(batches):
        codec = WordBpe(definition)
        for batch in batches:
            for part in small_batches(batch):
                ids = [codec.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32()))], [id_column, "token_ids"]
                )

    return documents.select(id_column, "text").mapInArrow(
        encode, f"`{id_column}` {kind}, token_ids array<int>"
    )


def token_digests(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of the encoding and
    of its decoding, to compare tokenizations without storing them.

    A null text is encoded as an empty one: no tokens, and the digests of the empty text.
    """

    def digest(batches):
        codec = WordBpe(definition)
        for batch in batches:
            for part in small_batches(batch):
                rows = [codec.digest(t or "") for t in part.column(1).to_pylist()]
                counts, ids, decoded = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )

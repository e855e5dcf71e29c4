"""Secrets in texts, found by reading assignments as source code and configuration do.

A text is read as pairs of a name and what is assigned to it: a quoted literal, a bare
value, or another name. Constants are followed from name to name within the text, so a
literal counts under every name it reaches. Each literal is scored by how sensitive these
names are and by how much it looks like a made-up value. Three plain patterns (an assignment to
a well-known name, a cloud access key, a long hexadecimal run) are always reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.tasks import small_batches

KINDS = ("assign", "access", "hex", "literal")
MIN_SCORE = 0.5

# The plain patterns. Shorter runs of the last two can be left out at once; a short
# assigned value is dropped only after the match, since no other match may begin in it.
_ASSIGN = re.compile(
    r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
_ASSIGN_LETTERS = 6
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# name = "literal", "name": 'literal', name := literal, NAME=$OTHER, <name>literal</name>.
# A name is read from its first letter on and never given up in part, so that a long run
# of letters is read once.
_PAIR = re.compile(
    r"""(?<![\w$.-]) (?P<name>[A-Za-z_][\w.-]*+)
        (?: ["'\]]{0,2}+ [ \t]*+ (?: := | => | [:=] (?![:=]) ) [ \t]*+
            (?: "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)'
              | [$][{(]?(?P<reference>[A-Za-z_]\w*+) | (?P<bare>[^\s"'`<>(){}\[\],;]++) )
          | >(?P<element>[^<>\n]++)</(?P=name)> )""",
    re.VERBOSE,
)
# Every name of a secret contains one of these.
_MAY_NAME_SECRET = re.compile("(?i)pass|pwd|secret|token|credential|key")
_IDENTIFIER = re.compile(r"[A-Za-z_][\w.]*")
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Words of names whose values are secrets.
SECRET_WORDS = {
    "apikey", "credential", "credentials", "passphrase", "passwd", "password", "pwd", "secret", "token",
}
# Words that make a key secret: api_key, privateKey.
SECRET_KEYS = {"access", "api", "auth", "encryption", "master", "private", "secret", "signing"}
# Words of names that speak about a secret without holding it: token_count, password-hint.
ABOUT_WORDS = {
    "count", "expires", "expiry", "field", "file", "header", "hint", "id", "label", "length", "limit", "max",
    "min", "name", "path", "policy", "prompt", "size", "ttl", "type", "url",
}
# Values that stand where a secret belongs.
PLACEHOLDERS = re.compile(r"(?i)(.)\1*|.*(?:changeme|example|placeholder|redacted|your[-_ ]).*|none|null|true|false|undefined")


class Span(NamedTuple):
    """Code points ``start`` to ``end``; ``name`` and ``score`` are set for literals."""

    start: int
    kind: int
    end: int
    name: str | None = None
    score: float | None = None


def names_secret(name: str) -> bool:
    """Whether a variable or setting of this name holds a secret."""
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    if ABOUT_WORDS.intersection(words):
        return False
    return not SECRET_WORDS.isdisjoint(words) or any(
        word in SECRET_KEYS and after in ("key", "keys") for word, after in zip(words, words[1:])
    )


def literal_score(literal: str, quoted: bool) -> float:
    """How much a value looks like a secret: long enough, varied, no placeholder and no sentence."""
    if len(literal) < 6 or PLACEHOLDERS.fullmatch(literal) or re.search(r"\s", literal):
        return 0.0
    kinds = sum(bool(re.search(kind, literal)) for kind in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    return min(1.0, (0.4 if quoted else 0.2) + 0.2 * kinds)


def assigned_literals(text: str) -> list[Span]:
    """Literals that reach a name of a secret, directly or through other names."""
    if not _MAY_NAME_SECRET.search(text):
        return []
    literals: list[tuple[str, int, int, bool]] = []
    sources: dict[str, list[str]] = {}
    for match in _PAIR.finditer(text):
        name, kind = match["name"], match.lastgroup
        value = match[kind]
        if kind == "reference" or (kind == "bare" and _IDENTIFIER.fullmatch(value)):
            sources.setdefault(name, []).append(value)
        if kind != "reference":
            literals.append((name, *match.span(kind), kind != "bare"))

    # From every secret name back to the names that its value comes from.
    secret = {name: name for name in [*sources, *(literal[0] for literal in literals)] if names_secret(name)}
    waiting = list(secret)
    while waiting:
        name = waiting.pop()
        for source in sources.get(name, ()):
            if source not in secret:
                secret[source] = secret[name]
                waiting.append(source)

    found = []
    for name, start, end, quoted in literals:
        if name in secret and (score := literal_score(text[start:end], quoted)) >= MIN_SCORE:
            found.append(Span(start, KINDS.index("literal"), end, secret[name], score))
    return found


def find_spans(text: str | None) -> list[Span]:
    """All secrets of a text by start, then kind; none if it is null.

    A literal inside a plain match is not reported again.
    """
    if not text:
        return []
    plain = [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= _ASSIGN_LETTERS]
    plain += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    plain += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    plain.sort()
    added, at, reach = [], 0, -1
    for literal in assigned_literals(text):
        while at < len(plain) and plain[at].start <= literal.start:
            reach = max(reach, plain[at].end)
            at += 1
        if reach < literal.end:
            added.append(literal)
    return sorted(plain + added)


def find_secrets(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``id, spans`` of every whole text: ``kind, start, end`` in code points (end exclusive),
    and for literals the sensitive ``name`` and ``score``. Null and empty texts have no spans;
    rows keep their id, also when it is null or repeated."""
    kind = documents.schema[id_column].dataType.simpleString()
    span = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64())]
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                spans = [
                    [{**s._asdict(), "kind": KINDS[s.kind]} for s in find_spans(text.as_py())] for text in part.column(1)
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, pa.list_(span))], [id_column, "spans"])

    return documents.select(id_column, "text").mapInArrow(
        find,
        f"`{id_column}` {kind}, spans array<struct<kind:string,start:long,end:long,name:string,score:double>>",
    )

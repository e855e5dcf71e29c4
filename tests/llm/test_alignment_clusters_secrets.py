"""Token alignment and clustering against brute force, and secrets in invented settings."""

from __future__ import annotations

import collections
import hashlib
import math
import os

import numpy as np
import pytest

from marquee.llm import centroids, secrets, token_alignment
from marquee.llm.bpe import byte_letters


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


TEXTS = [
    None,
    "",
    " ",
    "one",
    "The quick brown fox, unbelievably quick; fox!",
    "The quick brown fox, unbelievably quick; fox!",
    "  two  spaces\n\n and\ta tab ",
    "Ünï ‍cödé ΣΑΣ 日本語のテキスト 😀😀 naïve",
    "a piece's own sign ▁ changes bytes",
    "<|endoftext|> <s> </s> <unk> are plain words",
    "\x00\x1c \x85x  y  z",
    "long" * 5000,
    "word " * 3000,
    " " * 300_000 + "end" + "\n" * 300_000,
]


def whole_text_alignment(text, a_file, b_file):
    """Groups of a text from both tokenizations of the whole of it."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_str(a_file), SentencePieceProcessor(model_proto=b_file)
    a.encode_special_tokens = True
    if not text:
        return [], [], []
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_parts = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
    b_parts = [
        bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        for i in b_ids
    ]
    if not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
        return [], [], []
    groups, ends_a, ends_b = [], np.cumsum([*map(len, a_parts)]), np.cumsum([*map(len, b_parts)])
    a_from = b_from = 0
    for end in sorted(set(ends_a) & set(ends_b)):
        a_to, b_to = np.searchsorted(ends_a, end) + 1, np.searchsorted(ends_b, end) + 1
        groups.append((a_ids[a_from:a_to], b_ids[b_from:b_to]))
        a_from, b_from = a_to, b_to
    return a_ids, b_ids, groups


def test_alignment_equals_that_of_whole_texts(spark, scratch, vocabularies, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_LETTERS", 100)
    monkeypatch.setattr(token_alignment, "PART_LETTERS", 10)
    table = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    found = token_alignment.score_links(table.repartition(3), *vocabularies, scratch).collect()
    found = {row.doc_id: tuple(row)[1:] for row in found}
    assert len(found) == len(TEXTS)

    aligned = [whole_text_alignment(text, *vocabularies) for text in TEXTS]
    counts = collections.Counter((a[-1], b[-1]) for *_, groups in aligned for a, b in groups)
    best = collections.Counter()
    for (_, b), times in counts.items():
        best[b] = max(best[b], times)
    for i, (a_ids, b_ids, groups) in enumerate(aligned):
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        wins = sum(counts[link] == best[link[1]] for link in links)
        total = sum(counts[link] for link in links)
        assert found[i] == (len(a_ids), len(b_ids), len(groups), len(groups), wins, total, digest), TEXTS[i]


def test_alignment_of_no_documents(spark, scratch, vocabularies):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.score_links(empty, *vocabularies, scratch).count() == 0


def brute_force_clusters(rows, settings):
    rows = [
        (i, [math.floor(settings.scale * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == settings.dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    first = sorted(rows, key=lambda r: (hashlib.sha256(f"{settings.seed}:{r[0]}".encode()).hexdigest(), r[1]))
    points = [v for _, v in first[: settings.centroids]]

    def nearest(vector):
        return min((sum((x - y) ** 2 for x, y in zip(vector, p)), k) for k, p in enumerate(points))

    for _ in range(settings.rounds):
        members = collections.defaultdict(list)
        for _, vector in rows:
            members[nearest(vector)[1]].append(vector)
        points = [[sum(c) // len(members[k]) for c in zip(*members[k])] if members[k] else p for k, p in enumerate(points)]
    assigned = [(i, *reversed(nearest(vector))) for i, vector in rows]
    inertia = collections.Counter()
    for _, cluster, distance in assigned:
        inertia[cluster] += distance
    digest = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, c, d in assigned)


@pytest.mark.parametrize("rows", [0, 3, 200])
def test_clusters_equal_brute_force(spark, scratch, rows):
    settings = centroids.Clustering(centroids=5, rounds=4, dimensions=6, scale=100)
    random = np.random.default_rng(rows)
    table = [(i, (random.standard_normal(6) + i % 4).tolist()) for i in range(rows)]
    table += table[:20]  # repeated rows and ties
    table += [(900 + i, [2.0] * 6) for i in range(min(rows, 8))]
    odd = [(950, None), (951, []), (952, [1.0] * 5), (953, [1.0, None] * 3), (954, [float("nan")] * 6), (955, [float("inf")] * 6)]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    found = sorted(map(tuple, centroids.cluster_vectors(frame.repartition(4), scratch, settings).collect()))
    assert found == brute_force_clusters(table + odd, settings)


# All settings and secrets below are made up for the tests.


def found_texts(text):
    return [(secrets.KINDS[s.kind], text[s.start : s.end]) for s in secrets.find_spans(text)]


def test_plain_patterns_are_always_reported():
    text = "Ça: PassWord = 'abc123' token:short api_key=abcdef AKIA" + "A1B2" * 5 + " " + "0f" * 12 + " secret=abc"
    assert found_texts(text) == [
        ("assign", "PassWord = 'abc123"),
        ("assign", "api_key=abcdef"),
        ("access", "AKIA" + "A1B2" * 5),
        ("hex", "0f" * 12),
    ]
    # What a short value takes is not read again by the same pattern.
    assert found_texts("secret=token:abcdefgh") == [("literal", "token:abcdefgh")]


def test_assignments_to_secret_names_are_added():
    text = '''
        dbPassphrase := "correct-Horse7"
        {"private-key": 'p!9xQ#77', "private_key_path": "/etc/Keys/k1.pem"}
        <clientCredential>Zx9!kk-20</clientCredential>
        password = "changeme"
    '''
    added = [t for kind, t in found_texts(text) if kind == "literal"]
    assert added == ["correct-Horse7", "p!9xQ#77", "Zx9!kk-20"]


def test_constants_are_followed_to_secret_names():
    text = 'FIRST = "q8#Lm2!z"\nsecond = FIRST\nconnect(user="someone-Else1", pwd=second)\nother = "q8#Lm2!y"'
    assert found_texts(text) == [("literal", "q8#Lm2!z")]
    circle = 'a = b\nb = a\npwd = a\nb = "W3-xyz!q"'
    assert found_texts(circle) == [("literal", "W3-xyz!q")]


def test_prose_has_no_secrets():
    assert found_texts("The secret of a good key: patience. A token gesture; he said: 'never'. max_tokens = 4096000") == []


def test_secrets_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "pwd = 'a1-B2-c3'"), (1, "password" + " " * 200_000), (3, "a=" * 300_000), (4, "x" * 1_000_000)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    found = secrets.find_secrets(frame).collect()
    assert sorted((r.doc_id or 0, len(r.spans)) for r in found) == [(0, 1), (1, 0), (1, 0), (2, 0), (3, 0), (4, 0)]
    assert secrets.find_secrets(frame.limit(0)).count() == 0

"""Near-duplicate vectors against all pairs, and archives in an exact round trip."""

from __future__ import annotations

import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marquee.llm import archives, vector_dedup
from marquee.plans.workspace import materialize


def test_links_and_components_match_all_pairs(spark):
    random = np.random.default_rng(1)
    base = random.standard_normal((150, 16))
    near = base[:100] + random.standard_normal((100, 16)) * 0.1
    rows = np.concatenate([base, near, base[:5], base[:3] + 0.01]).astype(np.float32)
    table = [(i, v.tolist(), i % 3) for i, v in enumerate(rows)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None], 1), (904, rows[0].tolist(), None), (905, [], 0)]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(table + odd, "vec_id long, embedding array<float>, label int"))
    found = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    assert all(found[i] == (0, i) for i, *_ in odd)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    labels = np.arange(len(rows)) % 3
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    component = np.arange(len(rows))
    for _ in rows:
        component = np.where(linked, component, len(rows)).min(axis=1)
    assert [found[i] for i in range(len(rows))] == list(zip((linked.sum(axis=1) - 1).tolist(), component.tolist()))


def test_pairs_are_found_in_labels_much_larger_than_the_window(spark):
    random = np.random.default_rng(2)
    rows = random.standard_normal((20_000, 24))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = rows[1000:2000] - (rows[1000:2000] * rows[:1000]).sum(axis=1, keepdims=True) * rows[:1000]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    rows[1000:2000] = 0.931 * rows[:1000] + (1 - 0.931**2) ** 0.5 * aside
    table = pa.table({"vec_id": np.arange(len(rows)), "embedding": list(rows), "label": np.zeros(len(rows), np.int32)})
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(table), window=1)
    assert found.where("vec_id between 1000 and 1999 and component_id = vec_id - 1000").count() >= 993


def test_empty_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_dedup.near_duplicate_vectors(empty).count() == 0


def test_pages_survive_the_archive(spark, scratch):
    page = "<p>" + "long enough to share " * 20
    rows = [(5, "http://a/1", page), (2, "http://a/2", page), (9, None, page), (1, "x\r\ny", "short"), (3, "u", "short"), (4, "u", None), (6, "ü", "é\r\n\r\n" * 99), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    stored = archives.pages_to_store(pages, F.col("html"))
    packages = materialize(archives.write_packages(stored, f"{scratch}/packages", 300), f"{scratch}/written")
    assert packages.agg(F.sum("records")).first()[0] == len(rows)
    found = {r.page_id: r for r in archives.read_records(archives.record_positions(packages)).collect()}
    for page_id, _, html in rows:
        payload, record = (html or "").encode(), found[page_id]
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = html == page and page_id != 2
        assert (record.record_type, record.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert record.payload == (None if revisit else payload)
    empty = materialize(archives.write_packages(stored.limit(0), f"{scratch}/none"), f"{scratch}/nothing")
    assert archives.read_records(archives.record_positions(empty)).count() == 0


def test_members_are_found_with_and_without_zip64_records(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("a", b"first bytes of a")
            package.writestr("ü/b", b"bytes of b, also longer")
            package.comment = b"PK as a comment"
        members = archives.zip_members(file, len(file.getvalue()))
        read = {name: archives.read_range(file, *place) for name, place in members.items()}
        assert read == {"a": b"first bytes of a", "ü/b": b"bytes of b, also longer"}

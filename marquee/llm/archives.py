"""Web archives packaged in ZIP files, and a reader that needs no extraction.

A package holds one WARC file of separately compressed records and an index of their
positions, both stored uncompressed in the ZIP, as web archive collections do. The
reader finds the members through the central directory, also of ZIP64 packages, and
reads each record by its byte range. Pages with equal content are written once; later
ones are revisit records that refer to the first.

Packages are written to and read from any file system that Arrow can open, by the tasks
themselves. Every attempt writes a file of its own, and only those of successful tasks
enter the list of packages.
"""

from __future__ import annotations

import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import file_system

PACKAGE_BYTES = 256 << 20
"""Compressed records after which a task begins another package."""
LEAST_SHARED = 100
"""Payload bytes from which equal content is stored once."""
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"

PAGE = "page_id long, url string, payload binary, digest string, first_id long"


# Records ------------------------------------------------------------------------


def _header_text(value: str) -> str:
    """A value for one header line: white space and control letters percent-encoded."""
    return "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in value)


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id, url, payload: bytes, digest: str, first_id) -> bytes:
    """One compressed WARC 1.1 record: a response, or a revisit of page ``first_id``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = first_id is not None
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {_header_text(url or 'about:blank')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if revisit:
        lines.append(f"WARC-Refers-To: {_record_id(first_id)}")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    body = http.encode() + (b"" if revisit else payload)
    head = "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + body + b"\r\n\r\n") + packer.flush()


def parse_record(compressed: bytes) -> dict:
    """The WARC headers of a record (lower-case names), its HTTP headers and payload."""
    record = zlib.decompress(compressed, 31)
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = lambda lines: {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    version, *lines = head.decode("utf-8").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = fields(lines)
    http, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    return {"warc": headers, "http": fields(http.decode("utf-8").split("\r\n")[1:]), "payload": payload}


# Packages -----------------------------------------------------------------------


class _PackageWriter:
    """A ZIP package that is written front to back: records first, their index last."""

    def __init__(self, folder: str):
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.wacz"
        self.path = f"{folder}/{name}"
        self._file = files.open_output_stream(f"{root}/{name}")
        self._zip = zipfile.ZipFile(self._file, "w", zipfile.ZIP_STORED, allowZip64=True)
        self._records = self._zip.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True)
        self._index = io.BytesIO()
        self.bytes = self.records = 0

    def add(self, page_id, url, payload, digest, first_id) -> None:
        record = warc_record(page_id, url, payload, digest, first_id)
        self._records.write(record)
        entry = {"url": url, "page_id": page_id, "digest": digest, "offset": self.bytes, "length": len(record)}
        self._index.write(json.dumps(entry).encode() + b"\n")
        self.bytes += len(record)
        self.records += 1

    def close(self) -> tuple[str, int]:
        self._records.close()
        self._zip.writestr(zipfile.ZipInfo(INDEX), self._index.getvalue())
        self._zip.close()
        self._file.close()
        return self.path, self.records


def read_range(file, start: int, length: int) -> bytes:
    file.seek(start)
    data = file.read(length)
    if len(data) != length:
        raise EOFError(f"{length} bytes expected at {start}, {len(data)} found")
    return data


def zip_members(file, size: int) -> dict[str, tuple[int, int]]:
    """``name: (position of its bytes, length)`` of the stored members of a ZIP file.

    Reads the end of the file, the central directory and each member's local header.
    Sizes and positions of 2**32-1, and a record count of 2**16-1, stand in the ZIP64
    records instead.
    """
    tail_at = max(0, size - 65557)  # the end record and the longest comment
    tail = read_range(file, tail_at, size - tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no end of a central directory: not a ZIP file")
    entries, length, start = struct.unpack_from("<HII", tail, at + 10)
    if 0xFFFF == entries or 0xFFFFFFFF in (length, start):
        locator = read_range(file, tail_at + at - 20, 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the ZIP64 locator is missing")
        end = read_range(file, struct.unpack_from("<Q", locator, 8)[0], 56)
        entries, length, start = struct.unpack_from("<QQQ", end, 32)
    directory, members, at = read_range(file, start, length), {}, 0
    for _ in range(entries):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, plain, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
        position = struct.unpack_from("<I", directory, at + 42)[0]
        at += 46
        name = directory[at : at + name_length].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + name_length : at + name_length + extra_length]
        at += name_length + extra_length + comment_length
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that are full
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain, packed, position = (
                    next(values) if v == 0xFFFFFFFF else v for v in (plain, packed, position)
                )
            extra = extra[4 + n :]
        if method == 0:
            names = struct.unpack_from("<HH", read_range(file, position, 30), 26)
            members[name] = (position + 30 + sum(names), packed)
    return members


# Tables -------------------------------------------------------------------------


def pages_to_store(pages: DataFrame, html: Column, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Rows to write (PAGE): ``first_id`` is the page whose equal content is stored, or null
    for a page that is stored itself. Null content is empty. Rows that repeat the first
    page's id are stored too."""
    payload = F.coalesce(html, F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    firsts = (
        pages.select("page_id", payload.alias("payload"))
        .where(F.octet_length("payload") >= least_shared)
        .groupBy(F.sha2("payload", 256).alias("digest"))
        .agg(F.min("page_id").cast("long").alias("first_id"), F.count("*").alias("pages"))
        .where((F.col("pages") > 1) & F.col("first_id").isNotNull())
        .drop("pages")
    )
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return rows.join(firsts, "digest", "left").select(
        "page_id", "url", "payload", "digest", first.alias("first_id")
    )


def write_packages(rows: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write PAGE rows into packages below ``folder``: ``package, records`` for each.

    Writing happens whenever the result is computed: store it before using it twice.
    """

    def run(batches):
        writer, done = None, []
        for batch in batches:
            for at in range(batch.num_rows):
                writer = writer or _PackageWriter(folder)
                writer.add(*(column[at].as_py() for column in batch.columns))
                if writer.bytes >= package_bytes:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        yield pa.RecordBatch.from_pylist(
            [{"package": p, "records": n} for p, n in done],
            pa.schema([("package", pa.string()), ("records", pa.int64())]),
        )

    return rows.mapInArrow(run, "package string, records long")


def record_positions(packages: DataFrame) -> DataFrame:
    """``package, page_id, url, digest, start, length`` from the packages' indexes."""

    def entries(path: str) -> Iterator[dict]:
        files, inner = file_system(path)
        with files.open_input_file(inner) as file:
            members = zip_members(file, file.size())
            archive = members[ARCHIVE][0]
            file.seek(members[INDEX][0])
            left = members[INDEX][1]
            rest = b""
            while left:
                block = file.read(min(left, 1 << 20))
                left -= len(block)
                *lines, rest = (rest + block).split(b"\n")
                for entry in map(json.loads, lines):
                    yield {"package": path, "start": archive + entry.pop("offset"), **entry}

    schema = pa.schema(
        [("package", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("start", pa.int64()), ("length", pa.int64())]
    )

    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held = []
                for entry in entries(path):
                    held.append(entry)
                    if len(held) == 10_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    return packages.select("package").mapInArrow(
        run, "package string, page_id long, url string, digest string, start long, length long"
    )


RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def read_records(positions: DataFrame) -> DataFrame:
    """The records (RECORD) at ``package, start, length``, each read by its byte range.

    A response's size and digest are measured on what was read, and a digest that differs
    from the recorded one is an error. A revisit has no payload; its size and digest are
    those recorded for the page it refers to.
    """
    page = lambda urn: int(digits) if (digits := urn[len("<urn:page:") : -1]) else None
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def record(data: bytes) -> dict:
        parsed = parse_record(data)
        warc, payload = parsed["warc"], parsed["payload"]
        digest = warc["warc-payload-digest"].removeprefix("sha256:")
        response = warc["warc-type"] == "response"
        if response and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload of {warc['warc-record-id']}")
        return {
            "page_id": page(warc["warc-record-id"]),
            "url": warc["warc-target-uri"],
            "record_type": warc["warc-type"],
            "refers_to": None if response else page(warc["warc-refers-to"]),
            "payload_bytes": len(payload) if response else int(parsed["http"]["content-length"]),
            "payload_digest": digest,
            "payload": payload if response else None,
        }

    def run(batches):
        path, file = None, None
        for batch in batches:
            held, size = [], 0
            for package, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if package != path:
                    files, inner = file_system(package)
                    path, file = package, files.open_input_file(inner)
                held.append(record(read_range(file, start, length)))
                size += held[-1]["payload_bytes"]
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, schema)

    return positions.select("package", "start", "length").mapInArrow(run, RECORD)

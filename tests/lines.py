"""Small line tables built inside tests, and a plain-Python reading of the log rules."""

from __future__ import annotations

import datetime as dt
import re

RATING_SCHEMA = "source_file string, file_modified timestamp, line_no bigint, value string"
CATALOG_SCHEMA = "source_file string, line_no bigint, value string"

_TRIM = "".join(chr(c) for c in range(0x21))


def rating_table(spark, files: dict[str, list[str]], modified: dt.datetime | None = None, copies=()):
    """Rows of a rating log table; files named in ``copies`` appear twice."""
    stamp = modified or dt.datetime(2006, 3, 1, 12, 0, 0)
    rows = []
    for name, lines in files.items():
        for number, text in enumerate(lines, start=1):
            rows.append((name, stamp, number, text))
            if name in copies:
                rows.append((name, stamp, number, text))
    return spark.createDataFrame(rows, RATING_SCHEMA)


def catalog_table(spark, lines: list[str], name: str = "catalog/titles.csv"):
    return spark.createDataFrame(
        [(name, n, text) for n, text in enumerate(lines, start=1)], CATALOG_SCHEMA
    )


def _int32(text: str):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def _date(text: str):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def expected_ratings(files: dict[str, list[str]]) -> list[tuple]:
    """The ratings of the log rules, computed line by line in file order."""
    out = []
    for lines in files.values():
        movie, seen_header = None, False
        for raw in lines:
            line = raw.strip(_TRIM)
            if line.endswith(":"):
                seen_header = True
                movie = _int32(line[:-1])
                continue
            if not seen_header or movie is None:
                continue
            fields = line.rstrip(",").split(",", 3)
            if len(fields) < 3:
                continue
            customer = _int32(fields[0].strip(_TRIM))
            rating = _int32(fields[1].strip(_TRIM))
            date = _date(fields[2].strip(_TRIM))
            if customer is not None and rating is not None and date is not None:
                out.append((movie, customer, rating, date))
    return sorted(out)

"""Parsing and quarantine of rating-log lines, on small tables with odd lines."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lines import expected_ratings, rating_table
from marquee.functions import text as text_rules
from marquee.operators import blocks, rating_lines

D = dt.date


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_two_blocks_parse_to_typed_rows(spark):
    files = {"a.txt": ["31:", "70,5,2003-12-31", "70,5,2003-12-31", "8,1,2004-02-29", "9:", "70,2,2001-7-4"]}
    got = rating_lines.parse_ratings(rating_table(spark, files))
    assert [f.name for f in got.schema.fields] == ["MovieID", "CustomerID", "Rating", "Date"]
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["int", "int", "int", "date"]
    assert _rows(got) == [
        (9, 70, 2, D(2001, 7, 4)),
        (31, 8, 1, D(2004, 2, 29)),
        (31, 70, 5, D(2003, 12, 31)),
        (31, 70, 5, D(2003, 12, 31)),
    ]


def test_odd_lines_follow_the_rules(spark):
    # Made-up log lines covering the dirty cases of delivered files.
    files = {
        "odd.txt": [
            "99,5,2003-01-01",            # before the first header
            "﻿5:",                   # a byte-order mark makes the header malformed
            "10,1,2005-01-01",            # under a malformed header
            " 0007: \r",                  # padded, zero-filled header for movie 7
            " 10 ,\t9 ,2005-01-01 \r",    # spaces and tabs around fields; no range check
            "11,3,2005-01-01,extra",      # extra field ignored
            "12,3,2005-9-6",              # unpadded date
            "13,3,2005-02-30",            # impossible date
            "14,3,2005-09-06x",           # text after the date
            "15,3.5,2005-01-01",          # fractional rating
            "16,3",                       # missing date
            "",                           # blank line
            "   ",                        # whitespace only
            "1x,3,2005-01-01",            # letter in the customer
            "17,3,2005-01-01,",           # empty trailing field
            "18,-1,2005-01-01",           # negative rating is still a rating
            "8a:",                        # malformed header
            "19,4,2005-01-01",
            "8;",                         # not a header: belongs to the block before
            "3:",
            "4:",                         # empty block for movie 3
            "20,2,2004-02-29",
            "x" * 3000,                   # long corrupt line
            "2147483648:",                # header beyond the 32-bit range
            "21,1,2001-01-01",
        ]
    }
    table = rating_table(spark, files)
    assert _rows(rating_lines.parse_ratings(table)) == expected_ratings(files)
    reasons = {
        (r["line_no"], r["Reason"]) for r in rating_lines.quarantine_rating_lines(table).collect()
    }
    assert (1, "orphan") in reasons
    assert (2, "bad_header") in reasons and (3, "no_movie") in reasons
    assert {(n, "bad_record") for n in (8, 9, 10, 11, 12, 13, 14)} <= reasons
    assert (17, "bad_header") in reasons and (18, "no_movie") in reasons and (19, "no_movie") in reasons
    assert (23, "bad_record") in reasons and (24, "bad_header") in reasons
    classified = rating_lines.classify_rating_lines(table)
    kinds = classified.groupBy("LineKind").count().collect()
    assert sum(r["count"] for r in kinds) == len(files["odd.txt"])


def test_redelivered_file_counts_once(spark):
    files = {"a.txt": ["1:", "10,5,2004-03-01", "10,5,2004-03-01"], "b.txt": ["2:", "11,4,2005-01-01"]}
    table = rating_table(spark, files, copies={"a.txt"})
    assert table.count() == 8
    assert _rows(rating_lines.parse_ratings(table)) == expected_ratings(files)


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 7, 64])
def test_result_does_not_depend_on_chunking(spark, chunk_lines):
    rng = random.Random(chunk_lines)
    files = {}
    for f in range(3):
        lines = ["5,5,2005-05-05"]
        for _ in range(40):
            if rng.random() < 0.15:
                lines.append(rng.choice([f"{rng.randint(0, 9)}:", "x:", f"00{rng.randint(0, 9)}:"]))
            else:
                lines.append(f"{rng.randint(1, 30)},{rng.randint(1, 5)},2005-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}")
        files[f"f{f}.txt"] = lines
    table = rating_table(spark, files, copies={"f1.txt"})
    got = rating_lines.parse_ratings(table, chunk_lines=chunk_lines)
    assert _rows(got) == expected_ratings(files)


def test_block_annotation_carries_headers_across_chunks(spark):
    files = {"a.txt": ["x", "1:", "a", "b", "c", "d", "e", "2x:", "f"], "b.txt": ["g", "3:", "h"]}
    got = blocks.annotate_line_blocks(rating_table(spark, files), chunk_lines=2)
    by_line = {(r["source_file"], r["line_no"]): r["BlockHeader"] for r in got.collect()}
    assert by_line[("a.txt", 1)] is None
    assert all(by_line[("a.txt", n)] == "1:" for n in range(2, 8))
    assert by_line[("a.txt", 8)] == "2x:" and by_line[("a.txt", 9)] == "2x:"
    assert by_line[("b.txt", 1)] is None and by_line[("b.txt", 3)] == "3:"


def test_complete_rows_equal_parsed_rows(spark):
    files = {"a.txt": ["1:", "10,NULL,2005-01-01", "NULL,3,2005-01-01", "10,3,NULL", "10,3,2005-01-01", "11,2,2005-2-3"]}
    table = rating_table(spark, files)
    assert _rows(rating_lines.filter_complete_ratings(table)) == _rows(rating_lines.parse_ratings(table))


def test_carry_across_many_chunk_groups(spark):
    from marquee.operators.blocks import carry_from_earlier

    rows = [("f", p, {3: "a", 9: "b", 40: "c"}.get(p)) for p in range(60)] + [("g", 5, "z"), ("g", 70, None)]
    table = spark.createDataFrame(rows, "file string, pos long, key string")
    got = {
        (r["file"], r["pos"]): r["prev"]
        for r in carry_from_earlier(table, file_col="file", position_col="pos", key_col="key", out_col="prev", group_size=4).collect()
    }
    for p in range(60):
        earlier = [k for q, k in {3: "a", 9: "b", 40: "c"}.items() if q < p]
        assert got[("f", p)] == (earlier[-1] if earlier else None)
    assert got[("g", 5)] is None and got[("g", 70)] == "z"


def test_fields_between_spaces_parse_like_trimmed_ones(spark):
    # Made-up fields: each text stands alone, between control characters and among other spaces.
    texts = ["7", "+7", "-0012", "2147483647", "2147483648", "1.5", "1e3", "7 7", "", "+", "\u0667", "7L", "0x1",
             "2004-02-29", "2004-2-9", "2005-02-29", "0000-01-01", "0001-01-01", "9999-12-31", "2004-00-10",
             "2004-10-00", "2004-13-01", "12004-01-01", "2004-01", "2004-01-01T00", "+2004-01-01", "2004-01-01 x"]
    pads = [("", ""), (" \t", "\r\n"), ("\u0000\u001f", "\u0001 "), ("\u00a0", ""), ("", "\u007f"), ("\u0085", "\u2003")]
    rows = [(before + text + after,) for text in texts for before, after in pads]
    field = F.col("field")
    trimmed = text_rules.trim_fields(field)
    got = spark.createDataFrame(rows, "field string").select(
        field,
        text_rules.cast_int_fields(trimmed).alias("number"),
        text_rules.cast_int_fields(field, untrimmed=True).alias("number_untrimmed"),
        F.when(trimmed.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\\z"), F.try_to_date(trimmed, "yyyy-M-d")).cast("string").alias("date"),
        text_rules.parse_rating_dates(trimmed).cast("string").alias("date_trimmed"),
        text_rules.parse_rating_dates(field, untrimmed=True).cast("string").alias("date_untrimmed"),
    ).collect()
    assert sum(row.number is not None for row in got) == 12 and sum(row.date is not None for row in got) == 15
    for row in got:
        assert row.number == row.number_untrimmed, row
        assert row.date == row.date_trimmed == row.date_untrimmed, row


def test_a_chunk_delivered_twice_fits_the_buffer_of_a_window(spark):
    buffer = int(spark._jsparkSession.sessionState().conf().windowExecBufferInMemoryThreshold())
    assert 2 * blocks.DEFAULT_CHUNK_LINES <= buffer

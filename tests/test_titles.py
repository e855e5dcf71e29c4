"""Title catalog rules on small built catalogs with odd lines."""

from __future__ import annotations

import unicodedata

from lines import catalog_table
from marquee.operators import titles


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_catalog_edge_cases(spark):
    table = catalog_table(
        spark,
        [
            "7,1999,One, Two,Three",
            "8,1999,Ends,,",
            "9,1999",
            "10,1999,",
            "11,,No Year",
            "12, NULL ,Gone",
            "13,null,Stays",
            "14,,",
            "x,1999,Bad Id",
            "15,2001,Tab\tInside  Twice ",
            " 16 ,2002,Padded id",
            "",
            "   ",
            "16,2003,Second line for 16",
        ],
    )
    assert _rows(titles.parse_titles(table)) == sorted(
        [
            (7, "1999", "One, Two,Three"),
            (8, "1999", "Ends"),
            (9, "1999", ""),
            (10, "1999", ""),
            (11, "", "No Year"),
            (13, "null", "Stays"),
            (15, "2001", "Tab\tInside  Twice"),
            (16, "2002", "Padded id"),
            (16, "2003", "Second line for 16"),
        ]
    )
    quarantined = {(r["line_no"], r["Reason"]) for r in titles.quarantine_title_lines(table).collect()}
    assert quarantined == {(8, "short"), (9, "bad_id")}
    years = dict((r["YearOfRelease"], r["count"]) for r in titles.catalog_year_value_counts(table).collect())
    assert years["NULL"] == 1 and years["null"] == 1 and years[""] == 1
    dimension = {r["MovieID"]: tuple(r)[1:] for r in titles.title_dimension(table).collect()}
    assert dimension[16] == ("2002", "Padded id", 2)
    dups = _rows(titles.duplicate_catalog_ids(table))
    assert dups == [(16, 2, 2, 2)]


def test_normalized_duplicates_ignore_case_accents_and_spacing(spark):
    decomposed = unicodedata.normalize("NFD", "Café Noir")
    table = catalog_table(
        spark,
        [
            "1,2000,Café Noir",
            f"2,2001,{decomposed}",
            "3,2002,CAFÉ   noir",
            "4,2003,Cafe Noir",
            "5,2004,Straße",
            "6,2005,STRASSE",
            "7,2006,Café, Noir",
            "8,2007,",
            "9,2008,",
        ],
    )
    groups = {r["NormTitle"]: (r["MovieCount"], r["MovieIDs"]) for r in titles.title_normalized_duplicates(table).collect()}
    assert groups["café noir"] == (3, [1, 2, 3])
    assert groups["strasse"] == (2, [5, 6])
    assert groups[""] == (2, [8, 9])
    assert "cafe noir" not in groups

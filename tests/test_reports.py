"""The five reports on a small end-to-end fixture with known results."""

from __future__ import annotations

import datetime as dt
import math

from lines import catalog_table, rating_table
from marquee.operators import aggregates, rating_lines, titles

LOGS = {
    "log_a.txt": ["1:", "10,5,2004-03-01", "11,4,2004-03-02", "2:", "10,1,2005-12-31"],
    "log_b.txt": ["99,5,2003-01-01", "3:", "12,3,2005-01-15", "4:", "13,2,2005-06-07", "1:", "12,3,2005-07-08"],
}
CATALOG = ["1,1999,Salt, Smoke and Rain", "2,1987,Harbor Lights", "3,NULL,Undated Reel", "5,1999,Never Rated"]


def _inputs(spark):
    ratings = rating_lines.parse_ratings(rating_table(spark, LOGS))
    known = titles.parse_titles(catalog_table(spark, CATALOG))
    return ratings, known


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_aggregates(spark):
    ratings, known = _inputs(spark)
    assert _rows(aggregates.movie_stats(ratings)) == [(1, 4.0, 3), (2, 1.0, 1), (3, 3.0, 1), (4, 2.0, 1)]
    assert _rows(aggregates.rating_distribution(ratings)) == [(1, 1), (2, 1), (3, 2), (4, 1), (5, 1)]
    stats = dict((r["summary"], r["Rating"]) for r in aggregates.rating_stats(ratings).collect())
    assert stats["count"] == "6" and float(stats["mean"]) == 3.0
    assert math.isclose(float(stats["stddev"]), math.sqrt(2), rel_tol=1e-9)
    assert stats["min"] == "1" and stats["max"] == "5"


def test_joined_reports(spark):
    ratings, known = _inputs(spark)
    assert _rows(aggregates.ratings_with_titles(ratings, known)) == [
        (1, 10, 5, "01-03-2004", "1999", "Salt, Smoke and Rain"),
        (1, 11, 4, "02-03-2004", "1999", "Salt, Smoke and Rain"),
        (1, 12, 3, "08-07-2005", "1999", "Salt, Smoke and Rain"),
        (2, 10, 1, "31-12-2005", "1987", "Harbor Lights"),
    ]
    summary = aggregates.movie_summary(ratings, known)
    assert _rows(summary) == [(1, 4.0, 3, "1999", "Salt, Smoke and Rain"), (2, 1.0, 1, "1987", "Harbor Lights")]
    ordered = [tuple(r) for r in aggregates.release_year_distribution(summary).collect()]
    assert ordered == [("1987", 1), ("1999", 1)]


def test_rating_stats_of_one_and_no_rows(spark):
    one = spark.createDataFrame([(1, 2, 3, dt.date(2005, 1, 1))], "MovieID int, CustomerID int, Rating int, Date date")
    stats = dict((r["summary"], r["Rating"]) for r in aggregates.rating_stats(one).collect())
    assert stats["count"] == "1" and stats["stddev"] is None
    none = one.where("false")
    stats = dict((r["summary"], r["Rating"]) for r in aggregates.rating_stats(none).collect())
    assert stats == {"count": "0", "mean": None, "stddev": None, "min": None, "max": None}

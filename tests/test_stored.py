"""Tables that are replaced together or bucket by bucket, and reports checked by their totals."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lines import  rating_table
from marquee.operators import aggregates, rating_lines
from marquee.sinks.files import HadoopFiles

LOGS = {
    "a.txt": ["0,1,2001-01-01", "1:", "10,5,2004-03-01", "10,5,2004-03-01", "bad", "2:", "11,1,2005-12-31"],
    "b.txt": ["x:", "12,3,2005-01-15", "1:", "12,9,2005-07-08"],
}
CATALOG = ['1,1999,Salt, "Smoke" and Rain', "1,2000,Again", "2,1987,Harbor Lights", "3,NULL,Undated", "x1,1999,Bad"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_delivery_changes_by_hand(spark):
    ratings = [(1, 5, False), (1, 2, True), (1, 2, True), (2, 4, True), (3, 1, False)]
    frame = spark.createDataFrame(ratings, "MovieID int, Rating int, latest boolean")
    assert rows(aggregates.delivery_changes(frame, F.col("latest"))) == [(1, 1, 3, 5.0, 3.0), (2, 0, 1, None, 4.0)]


def test_counts_of_parts_add_up_to_all_reports(spark):
    ratings = rating_lines.parse_ratings(rating_table(spark, LOGS))
    parts = [ratings.where("MovieID = 1"), ratings.where("MovieID <> 1"), ratings.where("false")]
    counts = aggregates.add_counts(*map(aggregates.movie_value_counts, parts))
    assert rows(aggregates.movie_stats_of_counts(counts)) == rows(aggregates.movie_stats(ratings))
    distribution = aggregates.rating_distribution_of_counts(counts)
    assert rows(distribution) == rows(aggregates.rating_distribution(ratings))
    assert rows(aggregates.rating_stats_of_distribution(distribution)) == rows(aggregates.rating_stats(ratings))


def version(movie, customer, rating, day, arrived, line=1):
    return (movie, customer, rating, dt.date(2005, 1, day), dt.datetime(2006, 1, arrived), "f", line, 1)


VERSIONS = (
    "MovieID int, CustomerID int, Rating int, Date date, file_modified timestamp, source_file string, line_no long, Versions long"
)

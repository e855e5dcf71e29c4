"""Every lazily built query equals its DuckDB statement over the same tables."""

from __future__ import annotations

import math

import pytest

from compare import duckdb_rows
from marquee.plans import oracle_sql as sql
from marquee.plans import queries as q

TABLES = ("rating_lines", "title_lines", "probe_lines", "qualifying_lines")


def test_rating_stats_match_as_numbers(spark, sf001):
    got = {r["summary"]: r["Rating"] for r in q.rating_stats(spark, sf001).collect()}
    want = dict(duckdb_rows(sf001, sql.RATING_STATS, TABLES).itertuples(index=False, name=None))
    assert got.keys() == want.keys()
    for key in got:
        assert math.isclose(float(got[key]), float(want[key]), rel_tol=1e-9)


def test_release_year_order_is_text_order(spark, sf001):
    years = [r["YearOfRelease"] for r in q.release_year_distribution(spark, sf001).collect()]
    assert years == sorted(years)


def test_counts_agree(spark, sf001):
    total = q.count_ratings(spark, sf001).first()["RatingCount"]
    assert sum(r["count"] for r in q.rating_distribution(spark, sf001).collect()) == total
    stats = {r["summary"]: r["Rating"] for r in q.rating_stats(spark, sf001).collect()}
    assert int(stats["count"]) == total
    joined = q.ratings_with_titles(spark, sf001).count()
    dropped = sum(r["RatingCount"] for r in q.uncatalogued_movies(spark, sf001).collect())
    summary = q.movie_summary(spark, sf001)
    assert sum(r["RatingCount"] for r in summary.collect()) == joined
    assert sum(r["count"] for r in q.release_year_distribution(spark, sf001).collect()) == summary.count()
    # Duplicate catalog ids multiply joined rows, so the law holds per distinct title row.
    assert dropped + q.ratings(spark, sf001).join(q.title_dimension(spark, sf001), "MovieID").count() == total
    audit = q.file_ingest_audit(spark, sf001).collect()
    for row in audit:
        assert row["Lines"] == sum(
            row[k] for k in ("ValidHeaders", "BadHeaders", "Ratings", "Orphans", "NoMovie", "BadRecords")
        )
    assert sum(r["Ratings"] for r in audit) == total

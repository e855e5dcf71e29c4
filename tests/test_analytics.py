"""Analytic reports on seven ratings, with results worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from marquee.operators import analytics

A, B, C, D, E, F, G = (
    (1, 10, 5, date(2004, 1, 30)),
    (1, 10, 3, date(2004, 2, 6)),
    (1, 11, 4, date(2004, 2, 6)),
    (2, 10, 1, date(2004, 2, 14)),
    (2, 11, 2, date(2005, 3, 5)),
    (1, 12, 0, date(2004, 2, 26)),
    (3, 12, 7, date(1998, 12, 31)),
)
TITLES = [(1, "1999", "One"), (2, "2005", "Two"), (3, "1999", "Three"), (4, "2000", "Four")]
DEC98, JAN04, FEB04, MAR05 = date(1998, 12, 1), date(2004, 1, 1), date(2004, 2, 1), date(2005, 3, 1)

BY_RATINGS = {
    "movie_rating_histogram": [(1, 0, 0, 1, 1, 1, 1, 4), (2, 1, 1, 0, 0, 0, 0, 2), (3, 0, 0, 0, 0, 0, 1, 1)],
    "yearly_rating_distribution": [
        (1998, 0, 0, 0, 0, 0, 1, 1), (2004, 1, 0, 1, 1, 1, 1, 5), (2005, 0, 1, 0, 0, 0, 0, 1),
    ],
    "customer_activity": [
        (10, 3, 3.0, 2, A[3], D[3]), (11, 2, 3.0, 2, C[3], E[3]), (12, 2, 3.5, 2, G[3], F[3]),
    ],
    "monthly_rating_trend": [(DEC98, 1, 7.0, 1, 1), (JAN04, 1, 5.0, 1, 1), (FEB04, 4, 2.0, 3, 2), (MAR05, 1, 2.0, 1, 1)],
    "daily_rating_counts": [
        (G[3], 1, 7.0), (A[3], 1, 5.0), (B[3], 2, 3.5), (D[3], 1, 1.0), (F[3], 1, 0.0), (E[3], 1, 2.0),
    ],
    # Thursdays, Fridays and Saturdays.
    "weekday_rating_profile": [(4, 2, 3.5), (5, 3, 4.0), (6, 2, 1.5)],
    "movie_monthly_counts": [
        (1, JAN04, 1, 5.0), (1, FEB04, 3, 7 / 3), (2, FEB04, 1, 1.0), (2, MAR05, 1, 2.0), (3, DEC98, 1, 7.0),
    ],
    "movie_rating_span": [(1, A[3], F[3], 3), (2, D[3], E[3], 2), (3, G[3], G[3], 1)],
    "movie_rating_spread": [(1, (14 / 3) ** 0.5, 3.5, 0, 5), (2, 0.5**0.5, 1.5, 1, 2), (3, None, 7.0, 7, 7)],
    "duplicate_rating_pairs": [(1, 10, 2, 2, A[3], B[3])],
    # Movies have means of 3, 1.5 and 7.
    "customer_rating_bias": [(10, 3, 0.5), (11, 2, 0.75), (12, 2, -1.5)],
    # The first rating is on the 28th day before the last one of movie 1, that day included.
    "movie_rolling_28_day_counts": [
        (1, A[3], 1, 5.0), (1, B[3], 3, 4.0), (1, F[3], 4, 3.0), (2, D[3], 1, 1.0), (2, E[3], 1, 2.0), (3, G[3], 1, 7.0),
    ],
    "customer_first_month_cohorts": [
        (DEC98, 0, 1, 1), (DEC98, 62, 1, 1), (JAN04, 0, 1, 1), (JAN04, 1, 1, 1), (FEB04, 0, 1, 1), (FEB04, 13, 1, 1),
    ],
    # Seven days without a rating continue a session, eight end it.
    "customer_rating_sessions": [
        (10, A[3], B[3], 2, 2), (10, D[3], D[3], 1, 1), (11, C[3], C[3], 1, 1), (11, E[3], E[3], 1, 1),
        (12, G[3], G[3], 1, 1), (12, F[3], F[3], 1, 1),
    ],
    "most_rated_movies": [(1, 1, 4), (2, 2, 2), (3, 3, 1)],
    "top_rated_movies": [],
}
BY_RATINGS_AND_TITLES = {
    "release_year_rating_summary": [("1999", 5, 3.8, 2), ("2005", 2, 1.5, 1)],
    "rating_by_movie_age": [(-1, 2, 4.0), (0, 1, 2.0), (5, 4, 3.0)],
    "ratings_before_release": [(2, "2005", 1, 2), (3, "1999", 1, 1)],
    "unrated_titles": [(4, "2000", "Four")],
}


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame([A, B, C, D, E, F, G], "MovieID int, CustomerID int, Rating int, Date date")


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame(TITLES, "MovieID int, YearOfRelease string, Title string")


def _same(found, expected) -> None:
    assert sorted(map(tuple, found.collect())) == [pytest.approx(row) for row in sorted(expected)]


@pytest.mark.parametrize("report", BY_RATINGS)
def test_report_of_ratings(ratings, report):
    _same(getattr(analytics, report)(ratings), BY_RATINGS[report])


@pytest.mark.parametrize("report", BY_RATINGS_AND_TITLES)
def test_report_of_ratings_and_titles(ratings, titles, report):
    _same(getattr(analytics, report)(ratings, titles), BY_RATINGS_AND_TITLES[report])


def test_rankings_leave_out_movies_with_few_ratings(ratings, titles):
    _same(analytics.top_rated_movies(ratings, k=5, min_ratings=2), [(1, 1, 3.0, 4), (2, 2, 1.5, 2)])
    _same(analytics.most_rated_movies(ratings, k=1), [(1, 1, 4)])
    best = analytics.top_movies_per_release_year(ratings, titles, k=1, min_ratings=1)
    _same(best, [("1999", 1, 3, 7.0, 1), ("2005", 1, 2, 1.5, 2)])
    _same(analytics.top_movies_per_release_year(ratings, titles, k=1, min_ratings=3), [("1999", 1, 1, 3.0, 4)])


def test_movies_that_joined_reports_drop(spark, ratings):
    catalog = spark.createDataFrame(
        [(1, "title"), (1, "null_year"), (2, "null_year"), (3, "malformed")], "MovieID int, TitleKind string"
    )
    _same(analytics.uncatalogued_movies(ratings, catalog), [(2, "unknown_year", 2), (3, "missing", 1)])


def test_record_before_each_rating(ratings):
    expected = [
        (*A, 0, None, 0, None), (*B, 1, 5.0, 1, 5.0), (*C, 1, 5.0, 0, None), (*D, 0, None, 2, 4.0),
        (*E, 1, 1.0, 1, 4.0), (*F, 3, 4.0, 1, 7.0), (*G, 0, None, 0, None),
    ]
    _same(analytics.rating_prior_record(ratings), expected)

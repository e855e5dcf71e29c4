"""Approximate, sampled and modelled queries meet their stated bounds."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from marquee.plans import queries as q


def test_distinct_estimates_within_bounds(spark, sf001):
    ratings = q.ratings(spark, sf001)
    exact = dict(ratings.groupBy("MovieID").agg(F.count_distinct("CustomerID")).collect())
    approx = dict(q.approx_distinct_raters_per_movie(spark, sf001).collect())
    assert approx.keys() == exact.keys()
    errors = [abs(approx[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
    exact_month = dict(
        ratings.groupBy(F.trunc("Date", "month")).agg(F.count_distinct("CustomerID")).collect()
    )
    approx_month = dict(q.approx_monthly_distinct_raters(spark, sf001).collect())
    assert approx_month.keys() == exact_month.keys()
    assert all(abs(approx_month[m] - exact_month[m]) <= 0.05 * exact_month[m] for m in exact_month)


def test_quantiles_and_heavy_raters(spark, sf001):
    counts = [r["n"] for r in q.ratings(spark, sf001).groupBy("CustomerID").agg(F.count(F.lit(1)).alias("n")).collect()]
    n = len(counts)
    for row in q.approx_customer_count_quantiles(spark, sf001).collect():
        p, v = row["P"], row["RatingsAtP"]
        assert sum(c < v for c in counts) <= (p + 0.001) * n
        assert sum(c <= v for c in counts) >= (p - 0.001) * n
    total = sum(counts)
    per = dict(q.ratings(spark, sf001).groupBy("CustomerID").count().collect())
    heavy = dict(q.approx_heavy_raters(spark, sf001).collect())
    assert {c for c, k in per.items() if k >= 0.001 * total} <= heavy.keys()
    assert all(per[c] >= 0.0005 * total and abs(heavy[c] - per[c]) <= 0.0005 * total for c in heavy)


def test_sample_is_a_reproducible_sub_bag_within_bounds(spark, sf001):
    first = q.sample_ratings_by_value(spark, sf001)
    rows = first.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, q.sample_ratings_by_value(spark, sf001).collect()))
    assert first.exceptAll(q.ratings(spark, sf001)).count() == 0
    per_value = dict(q.ratings(spark, sf001).groupBy("Rating").count().collect())
    kept = pd.Series([r["Rating"] for r in rows]).value_counts().to_dict()
    for value, f in {1: 0.05, 2: 0.05, 3: 0.01, 4: 0.01, 5: 0.01}.items():
        n = per_value.get(value, 0)
        assert abs(kept.get(value, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert set(kept) <= {1, 2, 3, 4, 5}


def test_similar_pairs_against_all_pairs(spark, sf001):
    import itertools

    got = {(r[0], r[1]): r[2] for r in q.approx_similar_movie_pairs(spark, sf001).collect()}
    sets: dict[int, set] = {}
    for movie, customer in q.ratings(spark, sf001).select("MovieID", "CustomerID").distinct().collect():
        sets.setdefault(movie, set()).add(customer)
    sets = {m: s for m, s in sets.items() if len(s) >= 20}
    exact = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in itertools.combinations(sorted(sets), 2)
    }
    similar = [p for p, j in exact.items() if j >= 0.5]
    assert sum(p in got for p in similar) >= 0.9 * len(similar)
    assert all(exact[p] >= 0.4 and abs(got[p] - exact[p]) <= 0.1 for p in got)

"""Aggregates over typed ratings and the joins that enrich them.

All of them are plain DataFrame aggregates: Spark combines map-side before the
shuffle, so a popular movie or a very active customer only ever contributes one
partial row per task to the exchange.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import format_rating_dates


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each value of ``col``: ``(col, count)``."""
    return df.groupBy(col).count()


def row_count(df: DataFrame, name: str = "RatingCount") -> DataFrame:
    """A one-row table with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Unrounded mean and count of ratings per movie."""
    return ratings.groupBy("MovieID").agg(
        F.avg("Rating").alias("AvgRating"), F.count("Rating").alias("RatingCount")
    )


def movie_value_counts(ratings: DataFrame) -> DataFrame:
    """How often each movie got each value: ``MovieID, Rating, count``.

    Every report except the list of ratings itself follows from this table. It adds up:
    the counts of old and of new ratings together are those of all ratings, so a job that
    keeps it never reads old ratings again.
    """
    return ratings.groupBy("MovieID", "Rating").agg(F.count(F.lit(1)).alias("count"))


def add_counts(*parts: DataFrame) -> DataFrame:
    """One table of ``movie_value_counts`` from those of separate sets of ratings."""
    rows = functools.reduce(DataFrame.unionByName, parts)
    return rows.groupBy("MovieID", "Rating").agg(F.sum("count").alias("count"))


def movie_stats_of_counts(counts: DataFrame) -> DataFrame:
    """``movie_stats`` from ``movie_value_counts``."""
    rated = F.sum("count")
    return counts.groupBy("MovieID").agg(
        (F.sum(F.col("Rating").cast("long") * F.col("count")) / rated).alias("AvgRating"), rated.alias("RatingCount")
    )


def rating_distribution_of_counts(counts: DataFrame) -> DataFrame:
    """``rating_distribution`` from ``movie_value_counts``."""
    return counts.groupBy("Rating").agg(F.sum("count").alias("count"))


def delivery_changes(ratings: DataFrame, latest: Column) -> DataFrame:
    """Each movie's count and mean before and after the ratings where ``latest`` holds.

    Only movies with such a rating have a row. Both sides come from one pass over
    ``ratings``, in which each task first adds up its own rows.
    """
    before = F.when(~latest, F.col("Rating"))
    return (
        ratings.groupBy("MovieID")
        .agg(
            F.count(before).alias("OldRatingCount"),
            F.count("Rating").alias("NewRatingCount"),
            F.avg(before).alias("OldAvgRating"),
            F.avg("Rating").alias("NewAvgRating"),
        )
        .where(F.col("OldRatingCount") < F.col("NewRatingCount"))
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Number of ratings per observed rating value."""
    return value_counts(ratings, "Rating")


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Five rows ``(summary, Rating)``: count, mean, sample stddev, min and max as text."""
    return rating_stats_of_distribution(rating_distribution(ratings))


def rating_stats_of_distribution(distribution: DataFrame) -> DataFrame:
    """``rating_stats`` from the number of ratings of each value.

    Values are summed as whole numbers, so the texts are the same to the last digit however
    the rows are partitioned. ``stack`` turns the single row into the five report rows.
    """
    times, value = F.col("count").cast("decimal(20,0)"), F.col("Rating").cast("decimal(10,0)")
    sums = distribution.where(F.col("Rating").isNotNull()).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n"),
        F.sum(times * value).alias("total"),
        F.sum(times * value * value).alias("squares"),
        F.min("Rating").alias("min"),
        F.max("Rating").alias("max"),
    )
    n, total, squares = (F.col(c).cast("double") for c in ("n", "total", "squares"))
    # n * squares - total ** 2, exact unless it has more than 38 digits.
    spread = F.coalesce(
        F.expr("try_subtract(try_multiply(cast(n AS decimal(20,0)), squares), try_multiply(total, total))")
        .cast("double"),
        n * squares - total * total,
    )
    stats = sums.select(
        F.col("n").cast("string").alias("count"),
        F.when(n > 0, total / n).cast("string").alias("mean"),
        F.when(n > 1, F.sqrt(spread / (n * (n - 1)))).cast("string").alias("stddev"),
        F.col("min").cast("string").alias("min"),
        F.col("max").cast("string").alias("max"),
    )
    return stats.select(
        F.expr(
            "stack(5, 'count', `count`, 'mean', mean, 'stddev', stddev, 'min', `min`, 'max', `max`)"
            " AS (summary, Rating)"
        )
    )


def join_on_movie(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner equi-join on ``MovieID`` with the key once, as the first column."""
    return left.join(right, "MovieID", "inner")


def enrich_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Each rating with the year and title of every catalog row of its movie.

    The catalog side is small and Spark broadcasts it when its measured size is
    under the broadcast threshold; otherwise it falls back to a shuffle join,
    where adaptive execution splits the partitions of very popular movies.
    """
    return join_on_movie(ratings, titles).select(
        "MovieID", "CustomerID", "Rating", "Date", "YearOfRelease", "Title"
    )


def ratings_with_titles(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """The enriched ratings as published, with the date as ``dd-MM-yyyy`` text."""
    return enrich_ratings(ratings, titles).withColumn(
        "Date", format_rating_dates(F.col("Date"))
    )


def movie_summary(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Per-movie mean and count with year and title.

    The aggregate runs before the join, so only one row per movie meets the
    catalog.
    """
    return summary_of_stats(movie_stats(ratings), titles)


def summary_of_stats(stats: DataFrame, titles: DataFrame) -> DataFrame:
    """``movie_summary`` from the figures of ``movie_stats``."""
    return join_on_movie(stats, titles).select(
        "MovieID", "AvgRating", "RatingCount", "YearOfRelease", "Title"
    )


def release_year_distribution(summary: DataFrame) -> DataFrame:
    """Rated, catalogued movies per release year, sorted by the year text."""
    return value_counts(summary, "YearOfRelease").orderBy("YearOfRelease")

"""Analytic reports over typed ratings ``MovieID, CustomerID, Rating, Date``.

Every report is a grouped aggregate, a window over pre-aggregated rows, or a
join of pre-aggregated sides. Aggregation happens before any join, so only one
row per movie (or per movie and day) meets the catalog, and windows only ever
see per-day or per-month rows, never the raw ratings of a popular movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import is_four_digit_year
from marquee.operators.aggregates import movie_stats

STAR_VALUES = (1, 2, 3, 4, 5)


def _star_counts(ratings: DataFrame, *keys: str) -> DataFrame:
    stars = [F.count_if(F.col("Rating") == v).alias(f"N{v}") for v in STAR_VALUES]
    other = F.count_if(~F.col("Rating").isin(*STAR_VALUES)).alias("NOther")
    return ratings.groupBy(*keys).agg(*stars, other, F.count(F.lit(1)).alias("Total"))


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per movie, the number of ratings at each star value, other values and in total."""
    return _star_counts(ratings, "MovieID")


def yearly_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Per calendar year of the rating date, the star-value distribution."""
    return _star_counts(ratings.withColumn("RatingYear", F.year("Date")), "RatingYear")


def customer_activity(ratings: DataFrame) -> DataFrame:
    """Per customer: ratings, mean rating, distinct movies and first and last dates."""
    return ratings.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("RatingCount"),
        F.avg("Rating").alias("AvgRating"),
        F.count_distinct("MovieID").alias("DistinctMovies"),
        F.min("Date").alias("FirstDate"),
        F.max("Date").alias("LastDate"),
    )


def month_of(date_col: str = "Date") -> F.Column:
    return F.trunc(F.col(date_col), "month")


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per calendar month: volume, mean and distinct active customers and movies."""
    return (
        ratings.withColumn("Month", month_of())
        .groupBy("Month")
        .agg(
            F.count(F.lit(1)).alias("RatingCount"),
            F.avg("Rating").alias("AvgRating"),
            F.count_distinct("CustomerID").alias("DistinctCustomers"),
            F.count_distinct("MovieID").alias("DistinctMovies"),
        )
    )


def _count_and_mean(ratings: DataFrame, *keys: str) -> DataFrame:
    return ratings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("RatingCount"), F.avg("Rating").alias("AvgRating")
    )


def daily_rating_counts(ratings: DataFrame) -> DataFrame:
    return _count_and_mean(ratings, "Date")


def weekday_rating_profile(ratings: DataFrame) -> DataFrame:
    """Count and mean by weekday, 1 for Monday through 7 for Sunday."""
    with_day = ratings.withColumn("Weekday", (F.weekday("Date") + 1).cast("int"))
    return _count_and_mean(with_day, "Weekday")


def movie_monthly_counts(ratings: DataFrame) -> DataFrame:
    return _count_and_mean(ratings.withColumn("Month", month_of()), "MovieID", "Month")


def movie_rating_span(ratings: DataFrame) -> DataFrame:
    """Per movie: first and last rating dates and the number of distinct rating days."""
    return ratings.groupBy("MovieID").agg(
        F.min("Date").alias("FirstDate"),
        F.max("Date").alias("LastDate"),
        F.count_distinct("Date").alias("ActiveDays"),
    )


def movie_rating_spread(ratings: DataFrame) -> DataFrame:
    """Per movie: sample stddev, exact median, minimum and maximum rating.

    The median is Spark's exact percentile, whose buffer is a map from value to
    count; ratings take few distinct values, so it stays small for any movie.
    """
    return ratings.groupBy("MovieID").agg(
        F.stddev_samp("Rating").alias("StdDev"),
        F.median("Rating").cast("double").alias("Median"),
        F.min("Rating").alias("MinRating"),
        F.max("Rating").alias("MaxRating"),
    )


def duplicate_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Customer and movie pairs rated more than once, with how the ratings differ."""
    return (
        ratings.groupBy("MovieID", "CustomerID")
        .agg(
            F.count(F.lit(1)).alias("Versions"),
            F.count_distinct("Rating").alias("DistinctRatings"),
            F.min("Date").alias("FirstDate"),
            F.max("Date").alias("LastDate"),
        )
        .where(F.col("Versions") >= 2)
    )


def customer_rating_bias(ratings: DataFrame) -> DataFrame:
    """Per customer, the mean of Rating minus the mean rating of the rated movie.

    Ratings are summed once per customer and movie; the per-movie means are
    derived from those sums, so both branches share one parse and one
    exchange, and only one row per movie is joined back (broadcast when it
    measures small).
    """
    pairs = ratings.groupBy("CustomerID", "MovieID").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("Rating").alias("_sum")
    )
    means = pairs.groupBy("MovieID").agg((F.sum("_sum") / F.sum("_n")).alias("_mean"))
    return (
        pairs.join(means, "MovieID")
        .groupBy("CustomerID")
        .agg(
            F.sum("_n").alias("RatingCount"),
            ((F.sum("_sum") - F.sum(F.col("_n") * F.col("_mean"))) / F.sum("_n")).alias(
                "MeanDeviation"
            ),
        )
    )


def _ranked_top(stats: DataFrame, k: int, order: list) -> DataFrame:
    # orderBy + limit plans as a distributed top-k (TakeOrderedAndProject); the
    # rank window then sees at most k rows.
    top = stats.orderBy(*order).limit(k)
    return top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_rated_movies(ratings: DataFrame, k: int = 100, min_ratings: int = 50) -> DataFrame:
    order = [F.col("AvgRating").desc(), F.col("RatingCount").desc(), F.col("MovieID").asc()]
    candidates = movie_stats(ratings).where(F.col("RatingCount") >= min_ratings)
    return _ranked_top(candidates, k, order).select("Rank", "MovieID", "AvgRating", "RatingCount")


def most_rated_movies(ratings: DataFrame, k: int = 100) -> DataFrame:
    order = [F.col("RatingCount").desc(), F.col("MovieID").asc()]
    return _ranked_top(movie_stats(ratings), k, order).select("Rank", "MovieID", "RatingCount")


def top_movies_per_release_year(
    ratings: DataFrame, dimension: DataFrame, k: int = 10, min_ratings: int = 20
) -> DataFrame:
    """Per release year, the k best-rated movies with at least ``min_ratings`` ratings.

    A ranking window with a rank filter lets Spark cut each year to k rows
    before the shuffle (window group limit).
    """
    stats = movie_stats(ratings).where(F.col("RatingCount") >= min_ratings)
    joined = stats.join(dimension.select("MovieID", "YearOfRelease"), "MovieID")
    by_year = Window.partitionBy("YearOfRelease").orderBy(
        F.col("AvgRating").desc(), F.col("RatingCount").desc(), F.col("MovieID").asc()
    )
    return (
        joined.withColumn("Rank", F.row_number().over(by_year).cast("int"))
        .where(F.col("Rank") <= k)
        .select("YearOfRelease", "Rank", "MovieID", "AvgRating", "RatingCount")
    )


def movie_rolling_28_day_counts(ratings: DataFrame, days: int = 28) -> DataFrame:
    """Per movie and rating day, ratings and mean over the trailing ``days`` days.

    Ratings are first reduced to one row per movie and day, so the range window
    per movie holds at most one row per calendar day, however popular the movie.
    """
    daily = ratings.groupBy("MovieID", "Date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("Rating").alias("_sum")
    )
    trailing = (
        Window.partitionBy("MovieID")
        .orderBy(F.unix_date("Date"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    n = F.sum("_n").over(trailing)
    total = F.sum("_sum").over(trailing)
    return daily.select(
        "MovieID",
        "Date",
        n.alias("Ratings28d"),
        (total / n).alias("Avg28d"),
    )


def customer_first_month_cohorts(ratings: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first rating, active in later months."""
    active = ratings.select("CustomerID", month_of().alias("Month")).distinct()
    first = Window.partitionBy("CustomerID")
    with_cohort = active.withColumn("CohortMonth", F.min("Month").over(first))
    sizes = (
        with_cohort.where(F.col("Month") == F.col("CohortMonth"))
        .groupBy("CohortMonth")
        .agg(F.count(F.lit(1)).alias("CohortSize"))
    )
    since = F.months_between("Month", "CohortMonth").cast("int")
    activity = (
        with_cohort.withColumn("MonthsSince", since)
        .groupBy("CohortMonth", "MonthsSince")
        .agg(F.count(F.lit(1)).alias("ActiveCustomers"))
    )
    return activity.join(sizes, "CohortMonth").select(
        "CohortMonth", "MonthsSince", "CohortSize", "ActiveCustomers"
    )


def customer_rating_sessions(ratings: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessions of each customer: runs of rating days at most ``max_gap_days`` apart.

    Ratings are reduced to one row per customer and day first; the session
    window then orders only those days.
    """
    days = ratings.groupBy("CustomerID", "Date").agg(F.count(F.lit(1)).alias("_n"))
    history = Window.partitionBy("CustomerID").orderBy("Date")
    gap = F.datediff(F.col("Date"), F.lag("Date").over(history))
    starts = days.withColumn("_start", F.when(gap.isNull() | (gap > max_gap_days), 1).otherwise(0))
    sessions = starts.withColumn(
        "_session",
        F.sum("_start").over(history.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return sessions.groupBy("CustomerID", "_session").agg(
        F.min("Date").alias("SessionStart"),
        F.max("Date").alias("SessionEnd"),
        F.sum("_n").alias("Ratings"),
        F.count(F.lit(1)).alias("ActiveDays"),
    ).drop("_session")


def release_year_rating_summary(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Ratings, mean and rated movies per release year.

    Each rating pairs with every distinct year its movie has in the catalog.
    Ratings are summed per movie before the join.
    """
    per_movie = ratings.groupBy("MovieID").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("Rating").alias("_sum")
    )
    years = titles.select("MovieID", "YearOfRelease").distinct()
    return (
        per_movie.join(years, "MovieID")
        .groupBy("YearOfRelease")
        .agg(
            F.sum("_n").alias("RatingCount"),
            (F.sum("_sum") / F.sum("_n")).alias("AvgRating"),
            F.count(F.lit(1)).alias("MovieCount"),
        )
    )


def _movie_years(ratings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Ratings summed per movie and rating year, with the movie's numeric release year."""
    per_year = ratings.groupBy("MovieID", F.year("Date").alias("_rating_year")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("Rating").alias("_sum")
    )
    known = dimension.where(is_four_digit_year(F.col("YearOfRelease"))).select(
        "MovieID", "YearOfRelease", F.col("YearOfRelease").try_cast("int").alias("_release_year")
    )
    return per_year.join(known, "MovieID")


def rating_by_movie_age(ratings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count and mean rating by years between release and rating (may be negative)."""
    return (
        _movie_years(ratings, dimension)
        .withColumn("Age", (F.col("_rating_year") - F.col("_release_year")).cast("int"))
        .groupBy("Age")
        .agg(
            F.sum("_n").alias("RatingCount"),
            (F.sum("_sum") / F.sum("_n")).alias("AvgRating"),
        )
    )


def ratings_before_release(ratings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Movies rated in a calendar year before their catalogued release year."""
    early = F.when(F.col("_rating_year") < F.col("_release_year"), F.col("_n")).otherwise(0)
    return (
        _movie_years(ratings, dimension)
        .groupBy("MovieID", "YearOfRelease")
        .agg(F.sum(early).alias("EarlyRatings"), F.sum("_n").alias("RatingCount"))
        .where(F.col("EarlyRatings") >= 1)
    )


def unrated_titles(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Catalog rows with a known year whose movie has no rating."""
    rated = ratings.select("MovieID").distinct()
    return titles.join(rated, "MovieID", "left_anti").select("MovieID", "YearOfRelease", "Title")


def uncatalogued_movies(ratings: DataFrame, classified_titles: DataFrame) -> DataFrame:
    """Rated movies without a known-year catalog row, and why the joins drop them."""
    per_movie = ratings.groupBy("MovieID").agg(F.count(F.lit(1)).alias("RatingCount"))
    catalog = (
        classified_titles.where(F.col("TitleKind").isin("title", "null_year"))
        .groupBy("MovieID")
        .agg(F.count_if(F.col("TitleKind") == "title").alias("_known"))
    )
    return (
        per_movie.join(catalog, "MovieID", "left")
        .where(F.coalesce(F.col("_known"), F.lit(0)) == 0)
        .select(
            "MovieID",
            F.when(F.col("_known").isNull(), F.lit("missing"))
            .otherwise(F.lit("unknown_year"))
            .alias("Reason"),
            "RatingCount",
        )
    )


def rating_prior_record(ratings: DataFrame) -> DataFrame:
    """Each rating with the number and mean of earlier ratings of its movie and by its customer.

    Earlier means on an earlier date; ratings of the same date never count. Ratings are
    added up per movie and date first, so a movie's running sums go over its days, however
    popular it is. A customer's go over their ratings, which moves those once.
    """
    day = F.unix_date("Date")
    own = Window.partitionBy("CustomerID").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    days = ratings.groupBy("MovieID", "Date").agg(F.sum("Rating").alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("MovieID").orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    before = F.sum("_rows").over(earlier)
    movies = days.select(
        "MovieID",
        "Date",
        F.coalesce(before, F.lit(0)).alias("MovieRatingsBefore"),
        (F.sum("_sum").over(earlier) / before).alias("MovieAvgBefore"),
    )
    customers = ratings.select(
        "*", F.count(F.lit(1)).over(own).alias("CustomerRatingsBefore"), F.sum("Rating").over(own).alias("_given")
    )
    # Divided after the join: whole numbers take less room on the way than means.
    mean = F.when(F.col("CustomerRatingsBefore") > 0, F.col("_given") / F.col("CustomerRatingsBefore"))
    return customers.join(movies, ["MovieID", "Date"]).select(
        "MovieID", "CustomerID", "Rating", "Date",
        "MovieRatingsBefore", "MovieAvgBefore", "CustomerRatingsBefore", mean.alias("CustomerAvgBefore"),
    )

"""Named jobs over a delivery folder of line tables.

Each function takes a session and the folder that holds ``rating_lines``,
``title_lines``, ``probe_lines`` and ``qualifying_lines`` as Parquet, and returns
a DataFrame. Most are lazy; jobs that write tables or reports do so when called, below
the shared work root, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import (
    aggregates,
    analytics,
    audit,
    blocks,
    rating_lines,
    sketches,
    titles,
)
from marquee.plans import workspace
from marquee.sinks import tables as sink_tables
from marquee.sources.tables import read_table


def rating_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_lines")


def title_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "title_lines")


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_lines.parse_ratings(rating_lines_table(spark, tables_dir))


def known_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles.parse_titles(title_lines_table(spark, tables_dir))


def write_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify the log once and write every line's outcome, one folder per kind of line:
    the typed ratings, and beside them the lines rejected for each reason."""
    return workspace.materialize(
        rating_lines.line_outcomes(classified_rating_lines(spark, tables_dir)),
        workspace.new_work_dir(spark, "rating-lines"),
        partition_by=["LineKind"],
    )


def write_title_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify the catalog once and write it, one folder per kind of line."""
    return workspace.materialize(
        titles.classify_title_lines(title_lines_table(spark, tables_dir)),
        workspace.new_work_dir(spark, "title-lines"),
        partition_by=["TitleKind"],
    )


def parse_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_lines.rating_rows(write_rating_lines(spark, tables_dir))


def annotate_line_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.annotate_line_blocks(rating_lines_table(spark, tables_dir))


def quarantine_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_lines.quarantined_rows(write_rating_lines(spark, tables_dir))


def filter_complete_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_lines.filter_complete_ratings(rating_lines_table(spark, tables_dir))


def parse_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles.filter_known_year(write_title_lines(spark, tables_dir)).select(*titles.TITLE_COLUMNS)


def quarantine_title_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles.quarantined_titles(write_title_lines(spark, tables_dir))


def title_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles.title_dimension(title_lines_table(spark, tables_dir))


def catalog_year_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles.catalog_year_value_counts(title_lines_table(spark, tables_dir))


def duplicate_catalog_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles.duplicate_catalog_ids(title_lines_table(spark, tables_dir))


def title_normalized_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles.title_normalized_duplicates(title_lines_table(spark, tables_dir))


def movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.movie_stats(ratings(spark, tables_dir))


def movie_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.movie_summary(ratings(spark, tables_dir), known_titles(spark, tables_dir))


def ratings_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.ratings_with_titles(
        ratings(spark, tables_dir), known_titles(spark, tables_dir)
    )


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.rating_distribution(ratings(spark, tables_dir))


def rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.rating_stats(ratings(spark, tables_dir))


def release_year_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.release_year_distribution(movie_summary(spark, tables_dir))


def latest_delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the newest files changed: each affected movie's count and mean before and after.

    The latest delivery is every line with the greatest ``file_modified``, whether or not
    it holds ratings.
    """
    lines = rating_lines_table(spark, tables_dir)
    rows = rating_lines.rating_rows(rating_lines.classify_rating_lines(lines), "file_modified")
    newest = lines.agg(F.max("file_modified").alias("newest"))
    # One row, so that Spark joins it without a shuffle.
    return aggregates.delivery_changes(
        rows.join(F.broadcast(newest)), F.col("file_modified") == F.col("newest")
    ).select("MovieID", "OldRatingCount", "NewRatingCount", "OldAvgRating", "NewAvgRating")


def rating_prior_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with what was known of its movie and its customer before that day.

    The parsed ratings are written first, since three plans read them.
    """
    parsed = workspace.materialize(ratings(spark, tables_dir), workspace.new_work_dir(spark, "ratings"))
    return analytics.rating_prior_record(parsed)


def count_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.row_count(ratings(spark, tables_dir), "RatingCount")


def classified_rating_lines(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return rating_lines.classify_rating_lines(rating_lines_table(spark, tables_dir), **options)


def title_dimension_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles.title_dimension(title_lines_table(spark, tables_dir))


def rating_block_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.rating_block_index(
        classified_rating_lines(spark, tables_dir, with_header_text=True)
    )


def file_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.file_ingest_audit(classified_rating_lines(spark, tables_dir, count_copies=True))


def ratings_outside_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.ratings_outside_scale(classified_rating_lines(spark, tables_dir))


def movie_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.movie_rating_histogram(ratings(spark, tables_dir))


def yearly_rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.yearly_rating_distribution(ratings(spark, tables_dir))


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_activity(ratings(spark, tables_dir))


def monthly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_rating_trend(ratings(spark, tables_dir))


def daily_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_rating_counts(ratings(spark, tables_dir))


def weekday_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekday_rating_profile(ratings(spark, tables_dir))


def movie_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.movie_monthly_counts(ratings(spark, tables_dir))


def movie_rating_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.movie_rating_span(ratings(spark, tables_dir))


def movie_rating_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.movie_rating_spread(ratings(spark, tables_dir))


def duplicate_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.duplicate_rating_pairs(ratings(spark, tables_dir))


def customer_rating_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_rating_bias(ratings(spark, tables_dir))


def top_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_rated_movies(ratings(spark, tables_dir))


def most_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.most_rated_movies(ratings(spark, tables_dir))


def top_movies_per_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_movies_per_release_year(
        ratings(spark, tables_dir), title_dimension_table(spark, tables_dir)
    )


def movie_rolling_28_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.movie_rolling_28_day_counts(ratings(spark, tables_dir))


def customer_first_month_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_first_month_cohorts(ratings(spark, tables_dir))


def customer_rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_rating_sessions(ratings(spark, tables_dir))


def release_year_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.release_year_rating_summary(
        ratings(spark, tables_dir), known_titles(spark, tables_dir)
    )


def rating_by_movie_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rating_by_movie_age(
        ratings(spark, tables_dir), title_dimension_table(spark, tables_dir)
    )


def ratings_before_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.ratings_before_release(
        ratings(spark, tables_dir), title_dimension_table(spark, tables_dir)
    )


def unrated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.unrated_titles(ratings(spark, tables_dir), known_titles(spark, tables_dir))


def uncatalogued_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.uncatalogued_movies(
        ratings(spark, tables_dir), titles.classify_title_lines(title_lines_table(spark, tables_dir))
    )


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_raters_per_movie(ratings(spark, tables_dir))


def approx_monthly_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_monthly_distinct_raters(ratings(spark, tables_dir))


def approx_customer_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_customer_count_quantiles(ratings(spark, tables_dir))


def _keeper(spark: SparkSession, purpose: str):
    work = workspace.new_work_dir(spark, purpose)

    def keep(df: DataFrame, name: str) -> DataFrame:
        return workspace.materialize(df, f"{work}/{name}")

    return keep


def approx_heavy_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_heavy_raters(
        ratings(spark, tables_dir), keep=_keeper(spark, "heavy-raters")
    )


def sample_ratings_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.sample_ratings_by_value(classified_rating_lines(spark, tables_dir))


def write_enriched_ratings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = aggregates.enrich_ratings(ratings(spark, tables_dir), known_titles(spark, tables_dir))
    return sink_tables.write_partitioned_by_month(
        enriched, workspace.new_work_dir(spark, "enriched-ratings")
    )


def approx_similar_movie_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_similar_movie_pairs(
        ratings(spark, tables_dir), keep=_keeper(spark, "similar-pairs")
    )

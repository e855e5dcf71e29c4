"""Accounting of the rating log: blocks, files and out-of-scale ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.rating_lines import RATING_COLUMNS


def rating_block_index(classified: DataFrame) -> DataFrame:
    """One row per header line with its block's line range and number of ratings.

    Every line of a block carries the block's header text and id, so they are
    grouping keys rather than aggregated strings, and the aggregate stays a
    map-side-combined hash aggregate however large a block is.
    """
    record = ~F.col("IsHeader")
    return (
        classified.where(F.col("BlockLine").isNotNull())
        .groupBy("source_file", "BlockLine", "BlockHeader", "BlockMovieID")
        .agg(
            F.count_if(record).alias("LineCount"),
            F.min(F.when(record, F.col("line_no"))).alias("FirstLine"),
            F.max(F.when(record, F.col("line_no"))).alias("LastLine"),
            F.count_if(F.col("LineKind") == "rating").alias("RatingCount"),
        )
        .select(
            "source_file",
            F.col("BlockLine").alias("line_no"),
            F.col("BlockHeader").alias("HeaderText"),
            F.col("BlockMovieID").alias("MovieID"),
            "LineCount",
            "FirstLine",
            "LastLine",
            "RatingCount",
        )
    )


def file_ingest_audit(classified: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, lines and every kind of line, with rating dates.

    ``classified`` must carry ``Copies`` (classify with ``count_copies=True``).
    """

    def kind(name: str) -> F.Column:
        return F.count_if(F.col("LineKind") == name)

    is_rating = F.col("LineKind") == "rating"
    return classified.groupBy("source_file").agg(
        F.max("file_modified").alias("FileModified"),
        F.max("Copies").cast("long").alias("Deliveries"),
        F.count(F.lit(1)).alias("Lines"),
        kind("header").alias("ValidHeaders"),
        kind("bad_header").alias("BadHeaders"),
        kind("rating").alias("Ratings"),
        kind("orphan").alias("Orphans"),
        kind("no_movie").alias("NoMovie"),
        kind("bad_record").alias("BadRecords"),
        F.min(F.when(is_rating, F.col("Date"))).alias("FirstDate"),
        F.max(F.when(is_rating, F.col("Date"))).alias("LastDate"),
    )


def ratings_outside_scale(classified: DataFrame) -> DataFrame:
    """Parsed ratings below 1 or above 5, with the file and line they came from."""
    return classified.where(
        (F.col("LineKind") == "rating") & ((F.col("Rating") < 1) | (F.col("Rating") > 5))
    ).select("source_file", "line_no", *RATING_COLUMNS)

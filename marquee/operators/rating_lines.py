"""Parsing of the block-structured rating log into typed ratings.

Each distinct line gets exactly one kind:

* ``header`` -- a valid block header ``<MovieID>:``;
* ``bad_header`` -- a header whose id is not a 32-bit integer;
* ``rating`` -- a well-formed record under a valid header;
* ``orphan`` -- a line before its file's first header;
* ``no_movie`` -- a line whose block header is malformed;
* ``bad_record`` -- any other line under a valid header, blank lines included.

The last four are the quarantine reasons. Parsing and quarantine are two
filters over the same classification, so every line is accounted for once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import (
    cast_int_fields,
    field,
    flag_missing_values,
    parse_rating_dates,
    split_fields,
    strip_trailing_commas,
)
from marquee.operators.blocks import DEFAULT_CHUNK_LINES, annotate_blocks

REJECT_REASONS = ("orphan", "bad_header", "no_movie", "bad_record")
RATING_COLUMNS = ("MovieID", "CustomerID", "Rating", "Date")


def _record_fields(trimmed: Column) -> Column:
    fields = split_fields(strip_trailing_commas(trimmed), 4)
    return F.struct(
        cast_int_fields(F.get(fields, 0), untrimmed=True).alias("customer"),
        cast_int_fields(F.get(fields, 1), untrimmed=True).alias("rating"),
        parse_rating_dates(F.get(fields, 2), untrimmed=True).alias("date"),
    )


# Record fields of a line, parsed from its trimmed text before the shuffle:
# trailing empty fields are dropped, at least three fields are needed and any
# further fields are ignored; a field that breaks its rule is NULL.
RECORD_FIELDS = {"_record": _record_fields}


def classify_rating_lines(
    lines: DataFrame,
    *,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    count_copies: bool = False,
    split_col: str | None = None,
    order_col: str = "line_no",
    with_header_text: bool = False,
) -> DataFrame:
    """One row per distinct rating-log line with ``LineKind`` and, for ratings, the fields."""
    blocks = annotate_blocks(
        lines,
        order_col=order_col,
        split_col=split_col,
        chunk_lines=chunk_lines,
        count_copies=count_copies,
        with_header_text=with_header_text,
        line_columns=RECORD_FIELDS,
    )
    parsed = (
        blocks.withColumn("_CustomerID", F.col("_record.customer"))
        .withColumn("_Rating", F.col("_record.rating"))
        .withColumn("_Date", F.col("_record.date"))
    )
    well_formed = (
        F.col("_CustomerID").isNotNull() & F.col("_Rating").isNotNull() & F.col("_Date").isNotNull()
    )
    kind = (
        F.when(F.col("IsHeader") & F.col("BlockMovieID").isNotNull(), F.lit("header"))
        .when(F.col("IsHeader"), F.lit("bad_header"))
        .when(F.col("BlockLine").isNull(), F.lit("orphan"))
        .when(F.col("BlockMovieID").isNull(), F.lit("no_movie"))
        .when(well_formed, F.lit("rating"))
        .otherwise(F.lit("bad_record"))
    )
    is_rating = F.col("LineKind") == "rating"
    return (
        parsed.withColumn("LineKind", kind)
        .withColumn("MovieID", F.when(is_rating, F.col("BlockMovieID")))
        .withColumn("CustomerID", F.when(is_rating, F.col("_CustomerID")))
        .withColumn("Rating", F.when(is_rating, F.col("_Rating")))
        .withColumn("Date", F.when(is_rating, F.col("_Date")))
        .drop("_record", "_CustomerID", "_Rating", "_Date")
    )


def line_outcomes(classified: DataFrame, *extra: str) -> DataFrame:
    """What became of each line, in the form that is worth storing: the fields of a rating,
    or the text of any other line. ``rating_rows`` and ``quarantined_rows`` read it."""
    text = F.when(F.col("LineKind") != "rating", F.col("value")).alias("value")
    return classified.select("source_file", "line_no", *extra, text, *RATING_COLUMNS, "LineKind")


def rating_rows(classified: DataFrame, *extra: str) -> DataFrame:
    """The rating lines of a classification, typed, with optional lineage columns."""
    return classified.where(F.col("LineKind") == "rating").select(*extra, *RATING_COLUMNS)


def parse_ratings(lines: DataFrame, *, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Typed ratings ``MovieID, CustomerID, Rating, Date`` from rating-log lines."""
    return rating_rows(classify_rating_lines(lines, chunk_lines=chunk_lines))


def quarantine_rating_lines(
    lines: DataFrame, *, chunk_lines: int = DEFAULT_CHUNK_LINES
) -> DataFrame:
    """Every distinct line that is neither a valid header nor a rating, with its reason."""
    return quarantined_rows(classify_rating_lines(lines, chunk_lines=chunk_lines))


def quarantined_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("LineKind").isin(*REJECT_REASONS)).select(
        "source_file", "line_no", "value", F.col("LineKind").alias("Reason")
    )


def filter_complete_ratings(
    lines: DataFrame, *, chunk_lines: int = DEFAULT_CHUNK_LINES
) -> DataFrame:
    """Records under valid headers, each field parsed on its own; keep complete rows.

    A field that fails its rule, is absent or is the text ``NULL`` becomes NULL.
    The sentinel is tested on the text of each field, never by comparing a typed
    integer with text.
    """
    blocks = annotate_blocks(lines, chunk_lines=chunk_lines)
    records = blocks.where(~F.col("IsHeader") & F.col("BlockMovieID").isNotNull())
    fields = split_fields(strip_trailing_commas(F.col("Trimmed")), 4)
    texts = records.select(
        F.col("BlockMovieID").alias("MovieID"),
        field(fields, 0).alias("_customer"),
        field(fields, 1).alias("_rating"),
        field(fields, 2).alias("_date"),
    )
    typed = texts.select(
        "MovieID",
        F.when(~flag_missing_values(F.col("_customer")), cast_int_fields(F.col("_customer"))).alias(
            "CustomerID"
        ),
        F.when(~flag_missing_values(F.col("_rating")), cast_int_fields(F.col("_rating"))).alias(
            "Rating"
        ),
        F.when(~flag_missing_values(F.col("_date")), parse_rating_dates(F.col("_date"))).alias("Date"),
    )
    return typed.dropna(subset=list(RATING_COLUMNS))

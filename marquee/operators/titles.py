"""Parsing and cleaning of the title catalog.

A catalog line is ``<MovieID>,<YearOfRelease>,<Title>``, where the title may hold
unquoted commas. Each non-blank line gets one ``TitleKind``:

* ``title`` -- well formed with a known year;
* ``null_year`` -- well formed, but the year is exactly ``NULL``;
* ``short`` -- fewer than two fields after trailing commas are removed;
* ``bad_id`` -- the id is not a 32-bit integer.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import (
    cast_int_fields,
    field,
    split_fields,
    strip_trailing_commas,
    trim_fields,
)

TITLE_COLUMNS = ("MovieID", "YearOfRelease", "Title")
REJECT_REASONS = ("short", "bad_id")


def classify_title_lines(lines: DataFrame) -> DataFrame:
    """One row per non-blank catalog line with ``TitleKind`` and its parsed parts."""
    trimmed = trim_fields(F.col("value"))
    parts = split_fields(strip_trailing_commas(trimmed), 3)
    staged = (
        lines.withColumn("_trimmed", trimmed)
        .where(F.col("_trimmed") != "")
        .withColumn("_parts", parts)
        .withColumn("MovieID", cast_int_fields(field(F.col("_parts"), 0)))
        .withColumn("YearOfRelease", field(F.col("_parts"), 1))
        .withColumn("Title", F.coalesce(field(F.col("_parts"), 2), F.lit("")))
    )
    kind = (
        F.when(F.size("_parts") < 2, F.lit("short"))
        .when(F.col("MovieID").isNull(), F.lit("bad_id"))
        .when(F.col("YearOfRelease") == "NULL", F.lit("null_year"))
        .otherwise(F.lit("title"))
    )
    return staged.withColumn("TitleKind", kind).drop("_trimmed", "_parts")


def well_formed_titles(classified: DataFrame) -> DataFrame:
    """Catalog lines that parse, unknown years included."""
    return classified.where(F.col("TitleKind").isin("title", "null_year"))


def filter_known_year(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("TitleKind") == "title")


def parse_titles(lines: DataFrame) -> DataFrame:
    """Typed titles ``MovieID, YearOfRelease, Title`` with known years."""
    return filter_known_year(classify_title_lines(lines)).select(*TITLE_COLUMNS)


def quarantine_title_lines(lines: DataFrame) -> DataFrame:
    """Non-blank catalog lines that cannot be parsed, with the reason."""
    return quarantined_titles(classify_title_lines(lines))


def quarantined_titles(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("TitleKind").isin(*REJECT_REASONS)).select(
        "source_file", "line_no", "value", F.col("TitleKind").alias("Reason")
    )


def title_dimension(lines: DataFrame) -> DataFrame:
    """Exactly one row per catalogued movie with a known year.

    Year and title come from the movie's first catalog line by file and line
    number, so joins against this table never multiply rows.
    """
    titles = filter_known_year(classify_title_lines(lines))
    first = F.min_by(
        F.struct("YearOfRelease", "Title"), F.struct("source_file", "line_no")
    )
    return (
        titles.groupBy("MovieID")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("CatalogLines"))
        .select(
            "MovieID",
            F.col("_first.YearOfRelease").alias("YearOfRelease"),
            F.col("_first.Title").alias("Title"),
            "CatalogLines",
        )
    )


def catalog_year_value_counts(lines: DataFrame) -> DataFrame:
    """Frequency of each trimmed year text over well-formed lines, ``NULL`` included."""
    return well_formed_titles(classify_title_lines(lines)).groupBy("YearOfRelease").count()


def duplicate_catalog_ids(lines: DataFrame) -> DataFrame:
    """Ids on two or more well-formed catalog lines, which multiply joined rows."""
    return (
        well_formed_titles(classify_title_lines(lines))
        .groupBy("MovieID")
        .agg(
            F.count(F.lit(1)).alias("LineCount"),
            F.count_distinct("Title").alias("DistinctTitles"),
            F.count_distinct("YearOfRelease").alias("DistinctYears"),
        )
        .where(F.col("LineCount") >= 2)
    )


_WHITE_SPACE_RUN = re.compile(r"\s+")


def _normal_title(title: str) -> str:
    folded = unicodedata.normalize("NFC", title).casefold()
    return _WHITE_SPACE_RUN.sub(" ", folded).strip(" ")


@F.pandas_udf(T.StringType())
def normalize_title(titles: pd.Series) -> pd.Series:
    """NFC, then full case folding, then single spaces for white-space runs, trimmed.

    Spark has no full case folding or Unicode normalization, so this small
    Arrow-batched helper does it per title.
    """
    return titles.map(_normal_title)


def title_normalized_duplicates(lines: DataFrame) -> DataFrame:
    """Titles shared by two or more ids once case, accent form and spacing are normalized."""
    titles = parse_titles(lines).select("MovieID", normalize_title("Title").alias("NormTitle"))
    ids = titles.select("NormTitle", "MovieID").distinct()
    return (
        ids.groupBy("NormTitle")
        .agg(
            F.count(F.lit(1)).alias("MovieCount"),
            F.array_sort(F.collect_list("MovieID")).alias("MovieIDs"),
        )
        .where(F.col("MovieCount") >= 2)
    )

"""Column expressions for the text rules of rating logs and title catalogs.

Every function takes and returns a :class:`pyspark.sql.Column`, so the rules run
inside whole-stage code generation on the executors; nothing here calls Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: the set stripped from both ends of a line or
# field (the same set as Java's String.trim). U+FEFF is deliberately not in it.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x00, 0x21))

# An optionally signed run of ASCII digits; the 32-bit range is checked by the cast.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

# A 4-digit year, then a 1-2 digit month and day, separated by hyphens.
YEAR_MONTH_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Exactly four ASCII digits, the only release-year texts usable as numbers.
FOUR_DIGIT_YEAR = r"^[0-9]{4}\z"


def trim_fields(col: Column) -> Column:
    """Strip U+0000-U+0020 from both ends (plain ``trim`` would keep tabs)."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def detect_header_suffix(trimmed: Column) -> Column:
    """True for a trimmed line that opens a block, i.e. ends in ``:``."""
    return trimmed.endswith(":")


def strip_header_suffix(trimmed: Column) -> Column:
    """The header text without its final ``:``."""
    return trimmed.substr(F.lit(1), F.length(trimmed) - 1)


def _between_spaces(pattern: str) -> str:
    """A whole-text pattern that also allows U+0000-U+0020 at either end."""
    return r"^[\x00-\x20]*" + pattern.removeprefix("^").removesuffix(r"\z") + r"[\x00-\x20]*\z"


def cast_int_fields(text: Column, untrimmed: bool = False) -> Column:
    """Signed 32-bit integer from exact digit text, else NULL.

    ``try_cast`` alone would also accept surrounding spaces; the regex keeps the
    rule strict, and the cast rejects values beyond the 32-bit range. With ``untrimmed``, the
    value is that of the trimmed text, at a fraction of the cost of trimming it first.
    """
    pattern = _between_spaces(SIGNED_DIGITS) if untrimmed else SIGNED_DIGITS
    return F.when(text.rlike(pattern), text.try_cast("int"))


def parse_rating_dates(text: Column, untrimmed: bool = False) -> Column:
    """A real calendar date from ``yyyy-M-d`` text, else NULL.

    Month and day may be unpadded; impossible dates such as 2004-02-30 and any
    trailing text give NULL. ``untrimmed`` works as in ``cast_int_fields``.
    """
    pattern = _between_spaces(YEAR_MONTH_DAY) if untrimmed else YEAR_MONTH_DAY
    return F.when(text.rlike(pattern), text.try_cast("date"))


def format_rating_dates(date: Column) -> Column:
    """A date as ``dd-MM-yyyy`` text, the form the published reports carry."""
    return F.date_format(date, "dd-MM-yyyy")


def strip_trailing_commas(text: Column) -> Column:
    """Remove every trailing comma, the same as dropping trailing empty fields."""
    return F.rtrim(text, F.lit(","))


def split_fields(text: Column, limit: int) -> Column:
    """Split on commas into at most ``limit`` fields; the last keeps the rest."""
    return F.split(text, ",", limit)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based), trimmed; NULL when the line has fewer fields."""
    return trim_fields(F.get(fields, index))


def is_four_digit_year(text: Column) -> Column:
    return text.rlike(FOUR_DIGIT_YEAR)


def flag_missing_values(text: Column) -> Column:
    """True where a text field is absent or holds the sentinel ``NULL``."""
    return text.isNull() | (text == F.lit("NULL"))

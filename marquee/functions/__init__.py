"""Scalar column functions shared by the parsing jobs."""

from marquee.functions.text import (
    CONTROL_AND_SPACE,
    cast_int_fields,
    detect_header_suffix,
    field,
    flag_missing_values,
    format_rating_dates,
    is_four_digit_year,
    parse_rating_dates,
    split_fields,
    strip_header_suffix,
    strip_trailing_commas,
    trim_fields,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "cast_int_fields",
    "detect_header_suffix",
    "field",
    "flag_missing_values",
    "format_rating_dates",
    "is_four_digit_year",
    "parse_rating_dates",
    "split_fields",
    "strip_header_suffix",
    "strip_trailing_commas",
    "trim_fields",
]

"""Strict parsers for string fields. Malformed values become null instead of raising, and input is never trimmed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in the daily post files.
MISSING_MARKERS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL"]

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"


def is_missing(field: Column) -> Column:
    """Return whether the field is null or a missing-value marker."""
    return field.isNull() | field.isin(MISSING_MARKERS)


def null_if_missing(field: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~field.isin(MISSING_MARKERS), field)


def null_if_empty(field: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(field != "", field)


def parse_time(field: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm[:ss]` string as a `timestamp_ntz`, unaffected by the session time zone."""
    return _cast_if_matches(field, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def parse_date(field: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` string as a date."""
    return _cast_if_matches(field, _DATE_PATTERN, "date")


def parse_decimal(field: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent. `NaN` and `Infinity` become null."""
    return _cast_if_matches(field, DECIMAL_PATTERN, "double")


def parse_count(field: Column) -> Column:
    """Parse a digits-only string as a non-negative integer."""
    return _cast_if_matches(field, "[0-9]+", "bigint")


def _cast_if_matches(field: Column, pattern: str, data_type: str) -> Column:
    # A plain cast is too lenient: it accepts padding, time zones, partial dates and type suffixes.
    return F.when(field.rlike(rf"\A{pattern}\z"), field.try_cast(data_type))

"""Date parsing. Invalid input returns null regardless of ANSI mode or time parser policy."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from loanloom.functions.fragments import (
    cast_to_string,
    extract_full_match,
    matches,
    replace_all,
)

YEAR_PATTERN = r"(?!0000)\d{4}"

_YEAR_FIRST_PATTERN = YEAR_PATTERN + r"-\d{1,2}-\d{1,2}"
_MONTH_FIRST_PATTERN = r"\A(\d{1,2}-\d{1,2})-(\d{4})\z"
_SLASH_DATE_PATTERN = r"\A(\d++)/(\d++)/"
_PARTIAL_DATE_OR_TIMESTAMP_PATTERN = (
    YEAR_PATTERN + r"(?:-\d{1,2}(?:-\d{1,2}(?:[ T] *\d{1,2}:\d.*)?)?)?"
)


def parse_feed_date(column: str) -> Column:
    """Parse the bronze date formats: year-month-day or month-day-year, with hyphens, slashes or dots.

    Day-first formats are never tried, so `01/02/2023` is 2 January. Dots count as separators only in
    values without a slash. Values with a short year, spaces or a time component return null.
    """
    text = cast_to_string(column)
    hyphenated = f"replace({text}, if(contains({text}, '/'), '/', '.'), '-')"
    return _parse_year_first_date(
        text, replace_all(hyphenated, _MONTH_FIRST_PATTERN, "$2-$1")
    )


def parse_year_first_date(column: str) -> Column:
    """Parse the stricter silver date formats: year-month-day or year/month/day, with optional zero padding."""
    text = cast_to_string(column)
    return _parse_year_first_date(
        text, replace_all(text, _SLASH_DATE_PATTERN, "$1-$2-")
    )


def parse_iso_date(column: str) -> Column:
    """Parse a hyphenated ISO date, ignoring surrounding spaces and any time. A missing day or month defaults to 1."""
    trimmed = f"trim({cast_to_string(column)})"
    return expr(
        f"try_cast({extract_full_match(trimmed, _PARTIAL_DATE_OR_TIMESTAMP_PATTERN)} AS date)"
    )


def _parse_year_first_date(text: str, normalised: str) -> Column:
    date_text = f"if({matches(text, _YEAR_FIRST_PATTERN)}, {text}, {extract_full_match(normalised, _YEAR_FIRST_PATTERN)})"
    return expr(f"try_cast({date_text} AS date)")

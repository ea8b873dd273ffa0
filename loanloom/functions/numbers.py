"""Numeric parsing. Invalid input returns null instead of raising, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from loanloom.functions.fragments import (
    cast_to_string,
    extract_full_match,
    matches,
    apply_without_codegen,
    quoted,
    replace_all,
)
from loanloom.functions.text import cleaned_fragment

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Currency and percent signs, thousands separators and spaces.
_FORMATTING_CHARS_PATTERN = "[$%, ]"

# Fast path for the common format, which needs no cleaning and is finite even as a 32-bit float.
_PLAIN_NUMBER_PATTERN = r"-?\d{1,18}+\.?+\d{0,18}+"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
NUMERIC_TYPES = (*_INTEGER_TYPES, "float", "double", "decimal")


def parse_double(column: str) -> Column:
    """Parse dirty strings such as `$1,234.50`, `12%` or `23_` as finite doubles.

    There is no scaling, locale handling or range check: `12%` is 12, `1,5` is 15 and `(100)` is null.
    """
    return expr(double_fragment(cast_to_string(column)))


def double_fragment(text: str) -> str:
    """Build the SQL for `parse_double` from an expression instead of a column name."""
    return _parse_floating_point(
        text, apply_without_codegen(text, _strip_number_formatting), "double"
    )


def parse_int(column: str) -> Column:
    """Parse like `parse_double` and truncate toward zero. Scientific notation and 32-bit overflow return null."""
    return expr(
        _truncate_to_integer(_strip_number_formatting(cast_to_string(column)), "int")
    )


def parse_amount(column: str, number_type: str = "float") -> Column:
    """Parse a decimal string as `number_type`. Surrounding spaces are allowed, but `$` and commas are not."""
    text = cast_to_string(column)
    numeric_text = extract_full_match(f"trim({text})", DECIMAL_PATTERN)
    if number_type in _INTEGER_TYPES:
        return expr(_truncate_to_integer(numeric_text, number_type))
    if number_type.startswith("decimal"):
        # A decimal cast would expand an exponent like 1e-999999999 digit by digit.
        is_near_zero = f"abs(try_cast({text} AS double)) < 1e-40"
        return expr(
            f"try_cast(if({is_near_zero} AND {numeric_text} != '', '0', {numeric_text}) AS {number_type})"
        )
    return expr(_parse_floating_point(text, numeric_text, number_type))


def percent(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimals using integer arithmetic."""
    numerator = quoted(numerator)
    denominator = quoted(denominator)
    return expr(
        f"((20000 * {numerator} + {denominator}) DIV nullif(2 * {denominator}, 0)) / 100"
    )


def total(column: str) -> Column:
    """Sum a column in double precision, ignoring nulls. Returns 0 if all values are null."""
    return expr(f"coalesce(sum(cast({quoted(column)} AS double)), 0D)")


def _strip_number_formatting(text: str) -> str:
    return extract_full_match(
        replace_all(cleaned_fragment(text), _FORMATTING_CHARS_PATTERN), DECIMAL_PATTERN
    )


def _parse_floating_point(text: str, numeric_text: str, number_type: str) -> str:
    # x % infinity is x unless x is infinite, so overflow becomes null with one evaluation of x.
    finite_or_null = f"nanvl(try_cast({numeric_text} AS {number_type}) % {number_type}('Infinity'), NULL)"
    return f"if({matches(text, _PLAIN_NUMBER_PATTERN)}, try_cast({text} AS {number_type}), {finite_or_null})"


def _truncate_to_integer(numeric_text: str, number_type: str) -> str:
    # Insert a zero after the sign so that ".5" has an integer part.
    integer_part = replace_all(numeric_text, r"\A([+-]?)(\d*+)\.\d*+\z", r"$1\0$2")
    return f"try_cast({integer_part} AS {number_type})"

"""Strict parsing of CSV text stored in a column.

Spark's built-in CSV parser silently repairs malformed quoting and needs one schema for all rows. These
functions flag malformed lines instead, and support files with different schemas.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from loanloom.functions.fragments import quoted

_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_lines(column: str) -> Column:
    """Split file contents on LF or CRLF, dropping empty lines and a leading byte order mark (BOM)."""
    return array_remove(split(quoted(column), "\\A\ufeff|\r?\n"), "")


def split_fields(column: str) -> Column:
    """Split a line into unquoted, untrimmed fields, or return null if its quoting is malformed.

    A valid field has no double quotes, or is fully quoted with inner quotes doubled. Empty fields become null.
    """
    line = col(quoted(column))
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), raw_fields
    )
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )

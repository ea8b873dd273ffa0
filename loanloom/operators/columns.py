"""Rule-based column selection, renaming and casting for tables whose schema isn't known in advance."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from loanloom.feeds import DATE_HEADERS, ID_HEADERS
from loanloom.functions.dates import parse_iso_date
from loanloom.functions.fragments import quoted
from loanloom.functions.numbers import NUMERIC_TYPES, parse_amount


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns of any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def columns_matching(df: DataFrame, pattern: str | None) -> list[str]:
    """Return the column names that fully match the regex `pattern`, in schema order; empty if there is no pattern."""
    return [
        name for name in df.columns if pattern and re.fullmatch(pattern, name, re.ASCII)
    ]


def rename_keys(df: DataFrame, id_headers: Sequence[str] = ID_HEADERS) -> DataFrame:
    """Rename the id and date columns to their standard names, `Customer_ID` and `snapshot_date`.

    A column that already has the standard name takes precedence, then the leftmost match of the highest-priority
    pattern. Spark column names are case-insensitive, so any other column that differs from the standard name only
    in case is suffixed with its position. Missing key columns are skipped.
    """
    names = standardize_key_names(df.columns, id_headers)
    return df if names == df.columns else df.toDF(*names)


def standardize_key_names(
    names: list[str], id_headers: Sequence[str] = ID_HEADERS
) -> list[str]:
    """Apply the `rename_keys` rules to a list of column names."""
    return _standardize_name(
        _standardize_name(names, "Customer_ID", id_headers),
        "snapshot_date",
        DATE_HEADERS,
    )


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast the listed columns that are present and pass the others through. Invalid values become null.

    Type names use the `DataFrame.dtypes` format.
    """
    source_types = {name.lower(): source_type for name, source_type in df.dtypes}
    casts = {
        name: _cast_column(name, source_type, target_type)
        for name, target_type in target_types.items()
        if (source_type := source_types.get(name.lower(), target_type)) != target_type
    }
    return df.withColumns(casts) if casts else df


def schema_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {column_type}" for name, column_type in column_types.items()
    )


def _standardize_name(
    names: list[str], standard_name: str, patterns: Sequence[str]
) -> list[str]:
    candidates = (
        position
        for pattern in (standard_name, *patterns)
        for position, name in enumerate(names)
        if re.fullmatch(pattern, name, re.ASCII)
    )
    match_index = next(candidates, None)
    if match_index is None:
        return names
    renamed = [
        f"{name}_{position}" if name.lower() == standard_name.lower() else name
        for position, name in enumerate(names, start=1)
    ]
    renamed[match_index] = standard_name
    return renamed


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    if source_type == "string" and target_type.partition("(")[0] in NUMERIC_TYPES:
        return parse_amount(name, target_type)
    if source_type == "string" and target_type == "date":
        return parse_iso_date(name)
    return expr(f"try_cast({quoted(name)} AS {target_type})")

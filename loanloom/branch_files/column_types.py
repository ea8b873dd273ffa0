"""Bulk schema inference for CSV files with different layouts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_and, count, expr, posexplode, posexplode_outer

from loanloom.branch_files.records import read_branch_files, split_records
from loanloom.functions.dates import YEAR_PATTERN
from loanloom.functions.fragments import matches
from loanloom.functions.numbers import DECIMAL_PATTERN

# Candidate non-string column types, narrowest first. Each corresponds to one bit of a bitmask.
TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")

_INTEGER_PATTERN = r"[+-]?\d++"
_BOOLEAN_PATTERN = "(?i:true|false)"
_DATE_PATTERN = YEAR_PATTERN + r"-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each branch file, to detect type drift.

    Malformed records are ignored, and columns with no values default to string.
    """
    files_df = read_branch_files(spark, folder)
    column_stats_df = (
        split_records(files_df.select("file_id", "lines"))
        .select("file_id", posexplode_outer("fields").alias("index", "value"))
        .filter("value IS NOT NULL")
        .groupBy("file_id", "index")
        .agg(
            bit_and(_compatible_types_mask("value")).alias("fitting"),
            count("*").alias("values"),
        )
    )
    type_cases = " ".join(
        f"WHEN (fitting & {_type_mask(name)}) > 0 THEN '{name}'" for name in TYPES
    )
    return (
        files_df.select("file_id", posexplode("headers").alias("index", "header"))
        .join(column_stats_df, ["file_id", "index"], "left")
        .selectExpr(
            "file_id",
            "index + 1 AS position",
            "header",
            f"CASE {type_cases} ELSE 'string' END AS inferred_type",
            "coalesce(values, 0) AS value_count",
        )
    )


def _compatible_types_mask(column: str) -> Column:
    return expr(f"""
        CASE WHEN {matches(column, _INTEGER_PATTERN)} THEN
                 CASE WHEN try_cast({column} AS int) IS NOT NULL THEN {_type_mask("int", "bigint", "double")}
                      WHEN try_cast({column} AS bigint) IS NOT NULL THEN {_type_mask("bigint", "double")}
                      ELSE {_type_mask("double")}
                 END
             WHEN {matches(column, DECIMAL_PATTERN)} THEN {_type_mask("double")}
             WHEN {matches(column, _BOOLEAN_PATTERN)} THEN {_type_mask("boolean")}
             WHEN try_cast({column} AS date) IS NULL THEN 0
             WHEN {matches(column, _DATE_PATTERN)} THEN {_type_mask("date", "timestamp")}
             WHEN {matches(column, _TIMESTAMP_PATTERN)} THEN {_type_mask("timestamp")}
             ELSE 0
        END""")


def _type_mask(*types: str) -> int:
    return sum(1 << TYPES.index(name) for name in types)

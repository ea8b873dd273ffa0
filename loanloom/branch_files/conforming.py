"""Bronze and silver transformations for files with varying schemas.

The feeds' header mapping rules are applied to headers stored as row data, so a single job can
process all files regardless of the number of layouts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_element_at, when

from loanloom.branch_files.records import read_branch_files, split_records
from loanloom.feeds import DATE_HEADERS, ENTITY_KEY, FEATURE_FEEDS, Feed
from loanloom.functions.fragments import literal, matches
from loanloom.functions.numbers import parse_double
from loanloom.functions.text import clean
from loanloom.months import DEFAULT_MONTHS, Months, in_months
from loanloom.operators.reshape import prevent_filter_pushdown
from loanloom.plans.bronze import with_feed_date


def with_layout(files_df: DataFrame) -> DataFrame:
    """Filter parsed files to the three feature feeds and add their column layout.

    `id_position` and `date_position` are 1-based and null if the key column is missing. `layout` holds
    the `header`, canonical `column_name` and `role` of every column.
    """
    id_position = _case_by_feed(lambda feed: _position("Customer_ID", feed.id_headers))
    date_position = _position("snapshot_date", DATE_HEADERS)
    positions = expr(
        f"struct({id_position} AS id_position, {date_position} AS date_position)"
    )
    layout = expr(f"""
        transform(headers, (header, index) -> struct(
            index + 1 AS position,
            header,
            CASE index + 1 WHEN id_position THEN 'Customer_ID'
                           WHEN date_position THEN 'snapshot_date'
                           ELSE header
            END AS column_name,
            CASE WHEN index + 1 IN (id_position, date_position) THEN 'key'
                 WHEN {_case_by_feed(lambda feed: matches("header", feed.number_headers))} THEN 'number'
                 ELSE 'other'
            END AS role))""")
    return (
        files_df.filter(col("feed").isin([feed.name for feed in FEATURE_FEEDS]))
        .withColumn("positions", prevent_filter_pushdown(positions))
        .select(*files_df.columns, "positions.*")
        .withColumn("layout", layout)
    )


def conform_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Map each header of each branch file to its canonical name and role: `key`, `number` or `other`."""
    return with_layout(read_branch_files(spark, folder)).selectExpr(
        "file_id", "inline_outer(layout)"
    )


def clean_any_schema(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Return cleaned branch data in long format: one row per non-key column of each record in `months`.

    Malformed records and files missing a key column are skipped. Records are not deduplicated.
    """
    files_df = (
        with_layout(read_branch_files(spark, folder))
        .filter("id_position IS NOT NULL AND date_position IS NOT NULL")
        .select("file_id", "id_position", "date_position", "layout", "lines")
    )
    key_columns = {
        "Customer_ID": field_at("id_position"),
        "snapshot_date": field_at("date_position"),
    }
    keyed_df = split_records(files_df).withColumns(key_columns)
    filtered_df = (
        with_feed_date(keyed_df)
        .filter(in_months(months))
        .withColumn("Customer_ID", clean("Customer_ID"))
    )
    is_number = col("role") == "number"
    return (
        filtered_df.selectExpr("*", "inline_outer(layout)")
        .filter("role != 'key'")
        .withColumn("value", field_at("position"))
        .select(
            "file_id",
            "record_no",
            "position",
            *ENTITY_KEY,
            "column_name",
            when(~is_number, clean("value")).alias("text_value"),
            when(is_number, parse_double("value")).alias("number_value"),
        )
    )


def field_at(position_column: str) -> Column:
    """Return the element of `fields` at the 1-based index in `position_column`, or null if out of bounds."""
    return try_element_at("fields", col(position_column))


def _case_by_feed(build_expr: Callable[[Feed], str]) -> str:
    return f"CASE feed {' '.join(f'WHEN {literal(feed.name)} THEN {build_expr(feed)}' for feed in FEATURE_FEEDS)} END"


def _position(canonical_name: str, alias_patterns: Sequence[str]) -> str:
    """Build SQL to locate the first header matching `canonical_name`, falling back to `alias_patterns` in order."""
    position_exprs = (
        f"array_position(transform(headers, header -> {matches('header', pattern)}), true)"
        for pattern in (canonical_name, *alias_patterns)
    )
    return f"int(get(array_remove(array({', '.join(position_exprs)}), 0), 0))"

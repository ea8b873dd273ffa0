"""Reports on how the cleaning rules transform raw values and where they cause data loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, sort_array, struct
from pyspark.sql.types import StringType

from loanloom.feeds import ATTRIBUTES, FEATURE_FEEDS, FINANCIALS, LOANS, Feed
from loanloom.functions.fragments import literal, quoted
from loanloom.functions.numbers import parse_double, parse_int
from loanloom.functions.text import clean, strip_garbage, tidy_underscores
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.columns import columns_of_type
from loanloom.operators.reshape import unpivot_columns, union_with_source, union_all
from loanloom.plans.layers import open_layers
from loanloom.plans.silver import clean_features, to_silver_loans
from loanloom.runtime import create_small_df
from loanloom.sources.inputs import Deliveries

TEXT_COLUMNS = (
    "customer_id",
    "full_name",
    "national_ref",
    "contact_ref",
    "occupation",
    "remarks",
)
NUMBER_COLUMNS = (
    "annual_income",
    "monthly_expense",
    "savings_balance",
    "credit_limit",
    "utilisation_ratio",
    "interest_rate",
    "total_debt",
)


def count_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` for each `column_name` and non-null `raw_value`."""
    values_df = unpivot_columns(df, columns, value="raw_value").filter(
        "raw_value IS NOT NULL"
    )
    return values_df.groupBy("column_name", "raw_value").agg(
        count("*").alias("row_count")
    )


def clean_text(
    spark: SparkSession,
    folder: str,
    feed: Feed = ATTRIBUTES,
    columns: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """Show each raw string after removing garbage characters (`stripped`) and then extra underscores (`cleaned`)."""
    return (
        count_column_values(Deliveries(spark, folder).feed(feed), columns)
        .withColumn("stripped", strip_garbage("raw_value"))
        .select(
            "column_name",
            "raw_value",
            "stripped",
            tidy_underscores("stripped").alias("cleaned"),
            "row_count",
        )
    )


def parse_numbers(
    spark: SparkSession,
    folder: str,
    feed: Feed = FINANCIALS,
    columns: Sequence[str] = NUMBER_COLUMNS,
) -> DataFrame:
    """Parse each distinct raw currency, percentage or other numeric string as both a double and an integer."""
    return count_column_values(Deliveries(spark, folder).feed(feed), columns).select(
        "column_name",
        "raw_value",
        parse_double("raw_value").alias("double_value"),
        parse_int("raw_value").alias("int_value"),
        "row_count",
    )


def cleaning_loss(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Count the values that silver silently nulls in each bronze string column, and report the most frequent one."""
    layers = open_layers(spark, folder, months)
    outcomes_by_feed = layers.per_feed(
        lambda feed: _count_cleaning_outcomes(layers.bronze(feed), feed)
    )
    return (
        union_with_source(
            {feed.bronze_table: df for feed, df in outcomes_by_feed.items()}
        )
        .groupBy("table_name", "column_name", "lost_value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("filled"),
            expr("sum(if(lost_value IS NULL, 0, rows)) AS lost"),
            expr(
                "min_by(lost_value, (-rows, lost_value)) FILTER (WHERE lost_value IS NOT NULL) AS top_lost_value"
            ),
        )
    )


def customer_id_merges(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Find customer IDs in the feature tables where two or more raw variants clean to the same value."""
    tables = open_layers(spark, folder, months).bronze_tables(FEATURE_FEEDS)
    raw_ids_df = union_all(
        df.selectExpr("Customer_ID AS spelling") for df in tables.values()
    )
    return (
        raw_ids_df.groupBy("spelling")
        .count()
        .withColumn("Customer_ID", clean("spelling"))
        .filter("Customer_ID IS NOT NULL")
        .groupBy("Customer_ID")
        .agg(
            sort_array(collect_list("spelling")).alias("spellings"),
            F.sum("count").alias("row_count"),
            expr("sum(if(spelling = Customer_ID, 0, count)) AS changed_rows"),
        )
        .filter("size(spellings) > 1")
    )


def _count_cleaning_outcomes(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Count non-null values per string column, grouped by `lost_value` (the raw value if silver nulls it)."""
    string_cols = columns_of_type(bronze_df, StringType)
    indexed_cols = list(enumerate(map(quoted, string_cols)))
    # Structs pass through the silver transformation unchanged, so raw values stay available for comparison.
    with_raw_df = bronze_df.withColumn("_raw", struct(*map(quoted, string_cols)))
    typed_df = (
        to_silver_loans(with_raw_df)
        if feed.name == LOANS.name
        else clean_features(with_raw_df, feed)
    )

    # Aggregate first: most rows lose no values and collapse into one group, leaving few rows to unpivot.
    loss_exprs = (
        expr(f"if({column} IS NULL, _raw.{column}, NULL) AS lost_{i}")
        for i, column in indexed_cols
    )
    counts_df = typed_df.groupBy(*loss_exprs).agg(
        *(expr(f"count(_raw.{column}) AS rows_{i}") for i, column in indexed_cols)
    )
    stack_args = ", ".join(
        f"{literal(name)}, lost_{i}, rows_{i}" for i, name in enumerate(string_cols)
    )
    outcomes_df = counts_df.selectExpr(
        f"stack({len(string_cols)}, {stack_args}) AS (column_name, lost_value, rows)"
    )

    # Add zero-count rows so that every column is reported even when the table is empty.
    zero_counts_df = create_small_df(
        bronze_df.sparkSession,
        [(name, 0) for name in string_cols],
        "column_name string, rows bigint",
    )
    return union_all([outcomes_df, zero_counts_df])

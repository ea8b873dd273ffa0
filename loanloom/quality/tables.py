"""Data profiling for the mart's tables. `folder` is a built mart or a raw input directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    lit,
    posexplode,
)
from pyspark.sql.types import DoubleType, FloatType

from loanloom.feeds import ATTRIBUTES, ENTITY_KEY, FINANCIALS, LOANS
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.columns import columns_of_type
from loanloom.operators.profiling import count_nulls, measure_shape, summarize_numbers
from loanloom.operators.ranks import exact_cut_points
from loanloom.operators.reshape import (
    aggregate_columns,
    unpivot_columns,
    union_with_source,
    union_all,
)
from loanloom.plans.accounting import count_rows, build_table_month_grid
from loanloom.plans.layers import open_layers
from loanloom.runtime import run_concurrently

PERCENTILES = (1, 25, 50, 75, 99)


def table_shape(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Return the row and column counts of each of the nine tables."""
    layers = open_layers(spark, folder, months)
    column_counts = {name: lit(len(df.columns)) for name, df in layers.tables().items()}
    date_dfs = layers.row_dates()
    return union_with_source(
        {
            name: measure_shape(date_dfs[name]).withColumn(
                "column_count", column_counts[name]
            )
            for name in date_dfs
        }
    )


def row_count_audit(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Count rows per table and month for reconciliation across layers."""
    date_dfs = open_layers(spark, folder, months).row_dates()
    return count_rows(
        build_table_month_grid(spark, date_dfs, months),
        {"row_count": union_with_source(date_dfs)},
    )


def null_profile(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Count nulls per month for every silver and gold column that contains any."""
    tables = open_layers(spark, folder, months).refined_tables()
    return union_with_source(
        {name: count_nulls(df, by=["snapshot_date"]) for name, df in tables.items()}
    )


def numeric_summary(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    first_columns: int | None = 5,
) -> DataFrame:
    """Compute the count, mean, minimum and maximum of the leading numeric columns in each silver and gold table."""
    tables = open_layers(spark, folder, months).leading_numbers(first_columns)
    return union_with_source(
        {name: summarize_numbers(df, first_columns) for name, df in tables.items()}
    )


def numeric_outliers(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    spread: float = 3.0,
) -> DataFrame:
    """Find numeric outliers in the attribute and financial tables, as silver applies no range validation."""
    layers = open_layers(spark, folder, months)

    def unpivot_numeric(df: DataFrame) -> DataFrame:
        numeric_cols = columns_of_type(df, DoubleType)
        return unpivot_columns(
            layers.reusable(df.select(*ENTITY_KEY, *numeric_cols)),
            numeric_cols,
            keep=ENTITY_KEY,
        )

    unpivoted_dfs = run_concurrently(
        spark,
        lambda feed: unpivot_numeric(layers.silver(feed)),
        [ATTRIBUTES, FINANCIALS],
    )
    return find_iqr_outliers(union_all(unpivoted_dfs), spread)


def find_iqr_outliers(values_df: DataFrame, spread: float = 3.0) -> DataFrame:
    """Return rows whose `value` is more than `spread` interquartile ranges outside its column's exact quartiles."""
    q1, q3 = col("cuts")[0], col("cuts")[2]
    margin = spread * (q3 - q1)
    bounds_df = exact_cut_points(values_df, "column_name", parts=4).select(
        "column_name",
        (q1 - margin).alias("low_fence"),
        (q3 + margin).alias("high_fence"),
    )
    # The bounds have one row per column, so they are small enough to broadcast.
    return values_df.join(broadcast(bounds_df), "column_name").filter(
        "value < low_fence OR value > high_fence"
    )


def approx_customer_counts(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    relative_error: float = 0.01,
) -> DataFrame:
    """Return exact row counts and approximate distinct customer counts per bronze table, by month and overall.

    Overall totals have a null date. Only fixed-size sketches are shuffled, and they are unaffected by row
    order or duplicates. `relative_error` is the relative standard deviation of the estimates.
    """
    tables = open_layers(spark, folder, months).bronze_tables()
    keys_df = union_with_source(
        {name: df.select(*ENTITY_KEY) for name, df in tables.items()}
    )
    return keys_df.groupingSets(
        [["table_name", "snapshot_date"], ["table_name"]], "table_name", "snapshot_date"
    ).agg(
        count("*").alias("row_count"),
        approx_count_distinct("Customer_ID", relative_error).alias("approx_customers"),
    )


def approx_amount_quantiles(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate monthly quantiles for every loan amount and financial metric."""
    layers = open_layers(spark, folder, months)
    return union_with_source(
        {
            feed.silver_table: sketch_quantiles(layers.silver(feed), percentiles)
            for feed in (LOANS, FINANCIALS)
        }
    )


def sketch_quantiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 500
) -> DataFrame:
    """Estimate percentiles per floating-point column and month, with a rank error of at most n / `accuracy`."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    aggregations = {
        "value_count": "count({column})",
        "quantiles": f"percentile_approx(double({{column}}), array({fractions_sql}), {accuracy})",
    }
    return (
        aggregate_columns(
            df,
            columns_of_type(df, FloatType, DoubleType),
            aggregations,
            by=["snapshot_date"],
        )
        .select("*", posexplode("quantiles").alias("index", "approx_value"))
        .withColumn("percentile", lit(list(percentiles))[col("index")])
        .select(
            "column_name", "snapshot_date", "percentile", "value_count", "approx_value"
        )
    )

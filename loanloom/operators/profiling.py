"""Data profiling for any table. Each profile is a single aggregation, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from loanloom.feeds import ENTITY_KEY
from loanloom.functions.numbers import percent
from loanloom.operators.columns import columns_of_type
from loanloom.operators.reshape import aggregate_columns


def measure_shape(df: DataFrame) -> DataFrame:
    """Return a single row with `row_count` and `column_count`."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def count_nulls(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count nulls per group and column, omitting zero counts. Empty strings and NaN don't count as null."""
    aggregations = {"null_count": "count(*) - count({column})", "row_count": "count(*)"}
    counts_df = aggregate_columns(df, df.columns, aggregations, by).filter(
        "null_count > 0"
    )
    return counts_df.withColumn("null_pct", percent("null_count", "row_count"))


def count_duplicate_keys(df: DataFrame, keys: Sequence[str] = ENTITY_KEY) -> DataFrame:
    """Return a single row with `duplicate_keys`: total rows minus distinct keys. Null counts as a key value."""
    return (
        df.groupBy(*keys)
        .count()
        .selectExpr("coalesce(sum(count - 1), 0) AS duplicate_keys")
    )


def summarize_numbers(df: DataFrame, first_columns: int | None = 5) -> DataFrame:
    """Return the count, mean, min and max of the first `first_columns` numeric columns, or of all if None."""
    aggregations = {
        "value_count": "count({column})",
        "mean_value": "avg(double({column}))",
        "min_value": "double(min({column}))",
        "max_value": "double(max({column}))",
    }
    return aggregate_columns(
        df, columns_of_type(df, NumericType)[:first_columns], aggregations
    ).drop("position")


def count_labels(df: DataFrame) -> DataFrame:
    """Return `row_count` and `label_pct` per month and label, plus per-label totals with a null `snapshot_date`.

    Null labels count as a separate class.
    """
    monthly_df = df.groupBy("snapshot_date", "label").count()
    periods_df = monthly_df.withColumn(
        "snapshot_date", expr("explode(array(snapshot_date, NULL))")
    )
    return (
        periods_df.groupBy("snapshot_date", "label")
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "period_rows", F.sum("row_count").over(Window.partitionBy("snapshot_date"))
        )
        .select(
            "snapshot_date",
            "label",
            "row_count",
            percent("row_count", "period_rows").alias("label_pct"),
        )
    )

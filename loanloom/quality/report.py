"""Data quality report for a single snapshot across the bronze, silver and gold layers."""

import logging
from collections.abc import Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanloom.feeds import ENTITY_KEY, GOLD_TABLE, LOANS
from loanloom.functions import delinquency
from loanloom.functions.fragments import literal
from loanloom.operators.profiling import (
    count_duplicate_keys,
    count_labels,
    count_nulls,
    measure_shape,
)
from loanloom.operators.reshape import union_with_source, union_all
from loanloom.plans.gold import click_columns
from loanloom.runtime import materialize, run_concurrently
from loanloom.sources.mart import Mart
from loanloom.sources.tables import NotBuiltError

log = logging.getLogger(__name__)

REPORT_TABLE = "reports_quality"
NULL_COLUMNS_LISTED = 10

# Tables covered by the report, mapped to their expected derived columns.
DERIVED_COLUMNS = {
    LOANS.bronze_table: (),
    LOANS.silver_table: delinquency.MEASURES,
    GOLD_TABLE: ("click_sum", "income_per_click"),
}


def snapshot_quality(mart: Mart, snapshot_date: date) -> DataFrame:
    """Profile the shape, nulls, duplicate keys, derived columns and class balance of a stored snapshot.

    Returns `table_name`, `metric`, `subject` and `value`. A table that cannot be read produces a single
    `unreadable` metric, and the remaining tables are still profiled.
    """

    def profile_table(table_name: str) -> DataFrame:
        try:
            df = mart.table(table_name).read([snapshot_date])
            metric_dfs = [table_metrics(df, DERIVED_COLUMNS[table_name])]
            if table_name == GOLD_TABLE:
                metric_dfs.append(feature_store_metrics(df))
            # Corrupt files only raise errors when scanned, so materialize inside the try block.
            return materialize(union_all(metric_dfs))
        except (NotBuiltError, PySparkException, Py4JJavaError):
            log.warning(
                "%s is unreadable for %s.", table_name, snapshot_date, exc_info=True
            )
            return _create_metric_row(mart.spark, "unreadable", "table", 1)

    reports = run_concurrently(mart.spark, profile_table, DERIVED_COLUMNS)
    return union_with_source(dict(zip(DERIVED_COLUMNS, reports, strict=True)))


def store_quality_report(mart: Mart, snapshot_date: date) -> None:
    """Write the snapshot's quality report to the mart, overwriting only that month's partition."""
    report_df = snapshot_quality(mart, snapshot_date).withColumn(
        "snapshot_date", lit(snapshot_date)
    )
    mart.table(REPORT_TABLE).replace(report_df.hint("rebalance"), [snapshot_date])


def table_metrics(
    df: DataFrame,
    derived_columns: Sequence[str] = (),
    max_null_columns: int = NULL_COLUMNS_LISTED,
) -> DataFrame:
    """Compute metrics for table shape, duplicate keys, nulls and the presence of derived columns.

    Null metrics cover only the first `max_null_columns` columns that contain nulls.
    """
    null_counts_df = count_nulls(df).orderBy("position").limit(max_null_columns)
    metric_dfs = [
        _unpivot_metrics(measure_shape(df), "'table'", ["row_count", "column_count"]),
        _unpivot_metrics(null_counts_df, "column_name", ["null_count", "null_pct"]),
        *(
            _create_metric_row(df.sparkSession, "has_column", name, 1)
            for name in derived_columns
            if name in df.columns
        ),
    ]
    if set(ENTITY_KEY) <= set(df.columns):
        metric_dfs.append(
            _unpivot_metrics(count_duplicate_keys(df), "'table'", ["duplicate_keys"])
        )
    return union_all(metric_dfs)


def feature_store_metrics(gold_df: DataFrame) -> DataFrame:
    """Report the number of clickstream features and, if labels are present, each label's count and percentage."""
    metric_dfs = [
        _create_metric_row(
            gold_df.sparkSession, "fe_columns", "table", len(click_columns(gold_df))
        )
    ]
    if "label" in gold_df.columns:
        totals_df = (
            count_labels(gold_df)
            .filter("snapshot_date IS NULL")
            .withColumnRenamed("row_count", "label_count")
        )
        metric_dfs.append(
            _unpivot_metrics(
                totals_df,
                "coalesce(string(label), 'null')",
                ["label_count", "label_pct"],
            )
        )
    return union_all(metric_dfs)


def _unpivot_metrics(
    summary_df: DataFrame, subject_sql: str, metrics: Sequence[str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{metric}', {subject_sql}, double({metric})" for metric in metrics
    )
    return summary_df.selectExpr(
        f"stack({len(metrics)}, {stack_args}) AS (metric, subject, value)"
    )


def _create_metric_row(
    spark: SparkSession, metric: str, subject: str, value: int
) -> DataFrame:
    return spark.sql(
        f"SELECT {literal(metric)} AS metric, {literal(subject)} AS subject, {value}D AS value"
    )

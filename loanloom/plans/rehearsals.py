"""Simulate maintenance jobs against the delivery history to preview their effect before a production run.

Each simulation rebuilds the mart as of a point in time, in a temporary directory unless `mart_dir` is
given, and then runs one of the jobs in `refresh`.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loanloom.feeds import ENTITY_KEY, FEATURE_FEEDS, LOANS
from loanloom.months import DEFAULT_MONTHS, Months, in_months
from loanloom.operators.reshape import union_with_source
from loanloom.plans.accounting import count_rows, build_table_month_grid
from loanloom.plans.backfill import build_layers
from loanloom.plans.layers import StoredLayers
from loanloom.plans.refresh import refresh, reload_feed, rerun_snapshot
from loanloom.runtime import materialize
from loanloom.sources.inputs import Deliveries
from loanloom.sources.mart import Mart

HEADLINE_COLUMNS = (
    "label",
    "label_def",
    "click_sum",
    "age",
    "occupation",
    "annual_income",
    "income_per_click",
)


def snapshot_rerun(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    built_at: datetime = datetime(2023, 10, 4),
    snapshot: date = date(2023, 10, 1),
    mart_dir: str | None = None,
) -> DataFrame:
    """Return the feature store as of `built_at`, after reprocessing only `snapshot` with its late-arriving rows."""
    deliveries = Deliveries(spark, folder)
    mart = Mart(spark, mart_dir)
    build_layers(deliveries.received_before(built_at), mart, months, FEATURE_FEEDS)
    rerun_snapshot(deliveries, mart, snapshot, FEATURE_FEEDS)
    return StoredLayers(mart, months).gold().select(*ENTITY_KEY, *HEADLINE_COLUMNS)


def late_rows_refresh(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    built_at: datetime = datetime(2023, 11, 4),
    mart_dir: str | None = None,
) -> DataFrame:
    """Return the feature store rows inserted or updated by refreshing a mart built as of `built_at`."""
    deliveries = Deliveries(spark, folder)
    mart = Mart(spark, mart_dir)
    build_layers(deliveries.received_before(built_at), mart, months, FEATURE_FEEDS)
    return refresh(deliveries, mart, built_at, months, FEATURE_FEEDS)


def snapshot_rollback(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    withdrawn_from: datetime = datetime(2023, 11, 20),
    snapshots: Months = (date(2023, 11, 1), date(2023, 12, 1)),
    mart_dir: str | None = None,
) -> DataFrame:
    """Count stored loan rows per month before and after rolling `snapshots` back to just before `withdrawn_from`."""
    deliveries = Deliveries(spark, folder)
    mart = Mart(spark, mart_dir)
    reload_feed(deliveries, LOANS, mart, months)
    before_df = materialize(_count_stored_loan_rows(mart, months, "rows_before"))
    reload_feed(deliveries.received_before(withdrawn_from), LOANS, mart, snapshots)
    after_df = _count_stored_loan_rows(mart, months, "rows_after")
    return before_df.join(after_df, ["table_name", "snapshot_date"]).select(
        "table_name",
        "snapshot_date",
        in_months(snapshots).alias("requested"),
        "rows_before",
        "rows_after",
    )


def _count_stored_loan_rows(mart: Mart, months: Months, count_column: str) -> DataFrame:
    tables = (LOANS.bronze_table, LOANS.silver_table)
    stored_df = union_with_source(
        {
            table: mart.table(table).read(months).select("snapshot_date")
            for table in tables
        }
    )
    return count_rows(
        build_table_month_grid(mart.spark, tables, months), {count_column: stored_df}
    )

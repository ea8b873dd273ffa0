"""Bronze layer: raw feed data partitioned into monthly snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, map_from_arrays
from pyspark.sql.types import StringType

from loanloom.feeds import FEEDS, Feed
from loanloom.functions.dates import parse_feed_date
from loanloom.functions.fragments import quoted
from loanloom.months import DEFAULT_MONTHS, Months, rebalance_by_month, in_months
from loanloom.operators.columns import columns_of_type, rename_keys
from loanloom.operators.reshape import prevent_filter_pushdown, union_with_source
from loanloom.plans.accounting import (
    JobReport,
    RowCounter,
    count_rows,
    build_table_month_grid,
)
from loanloom.runtime import run_concurrently
from loanloom.sources.inputs import Inputs
from loanloom.sources.mart import Mart


def with_feed_date(df: DataFrame) -> DataFrame:
    """Parse the `snapshot_date` string as a date. Unparseable values become null."""
    return df.withColumn(
        "snapshot_date", prevent_filter_pushdown(parse_feed_date("snapshot_date"))
    )


def to_bronze(df: DataFrame, feed: Feed, months: Months = DEFAULT_MONTHS) -> DataFrame:
    """Convert a batch or streaming feed to bronze, keeping rows whose snapshot date is in `months`.

    Key column names are standardized and empty strings become null, matching CSV semantics.
    Duplicate rows, duplicate keys and null ids are preserved.
    """
    return to_bronze_filtered(df, feed, in_months(months))


def to_bronze_filtered(df: DataFrame, feed: Feed, date_filter: Column) -> DataFrame:
    """Convert a feed like `to_bronze`, keeping rows whose parsed date satisfies `date_filter`."""
    filtered_df = with_feed_date(rename_keys(df, feed.id_headers)).filter(date_filter)
    string_columns = columns_of_type(filtered_df, StringType)
    return filtered_df.withColumns(
        {c: expr(f"if({quoted(c)} = '', NULL, {quoted(c)})") for c in string_columns}
    )


def ingest_feed(
    inputs: Inputs, feed: Feed, mart: Mart, months: Months = DEFAULT_MONTHS
) -> JobReport:
    """Overwrite the `months` partitions of the feed's bronze table in a single write."""
    source_counter = RowCounter(inputs.feed(feed))
    bronze_df = to_bronze(source_counter.rows, feed, months)
    rows_saved = mart.table(feed.bronze_table).replace(
        rebalance_by_month(bronze_df), months
    )
    return JobReport(
        table=feed.bronze_table,
        rows_loaded={feed.source_table: source_counter.total(rows_saved)},
        rows_saved=rows_saved,
        columns_saved=len(bronze_df.columns),
        months_built=tuple(months),
    ).logged()


def build_bronze(
    inputs: Inputs,
    mart: Mart,
    months: Months = DEFAULT_MONTHS,
    feeds: Sequence[Feed] = FEEDS,
) -> list[JobReport]:
    """Ingest the feeds concurrently."""
    return run_concurrently(
        mart.spark, lambda feed: ingest_feed(inputs, feed, mart, months), feeds
    )


def backfill_bronze(
    inputs: Inputs, mart: Mart, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Build only the bronze layer and return row counts per table and month.

    `rows_loaded` is the feed's total row count across all dates; `rows_saved` is the row count of the
    month's partition after the write.
    """
    totals = {
        report.table: sum(report.rows_loaded.values())
        for report in build_bronze(inputs, mart, months)
    }
    stored_df = union_with_source(
        {name: mart.table(name).read(months).select("snapshot_date") for name in totals}
    )
    rows_loaded = map_from_arrays(lit(list(totals)), lit(list(totals.values())))[
        col("table_name")
    ]
    return count_rows(
        build_table_month_grid(mart.spark, totals, months), {"rows_saved": stored_df}
    ).select(
        "table_name",
        "snapshot_date",
        rows_loaded.cast("bigint").alias("rows_loaded"),
        "rows_saved",
    )

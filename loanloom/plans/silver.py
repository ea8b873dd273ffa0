"""Silver layer: typed loans with delinquency metrics, and cleaned features deduplicated by customer and month."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from loanloom.feeds import ENTITY_KEY, FEEDS, ID_HEADERS, LOANS, Feed
from loanloom.functions import delinquency
from loanloom.functions.dates import parse_year_first_date
from loanloom.functions.numbers import parse_double
from loanloom.functions.text import clean
from loanloom.months import DEFAULT_MONTHS, Months, rebalance_by_month
from loanloom.operators.columns import (
    cast_columns,
    columns_matching,
    columns_of_type,
    rename_keys,
)
from loanloom.operators.dedup import deduplicate_by_key
from loanloom.operators.reshape import union_with_source
from loanloom.plans.accounting import (
    JobReport,
    RowCounter,
    count_rows,
    build_table_month_grid,
)
from loanloom.runtime import run_concurrently
from loanloom.sources.mart import Mart

LOAN_AMOUNTS = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")

# Target data type of each loan column in the silver layer.
LOAN_TYPES = {
    "loan_id": "string",
    "Customer_ID": "string",
    "loan_start_date": "date",
    "tenure": "int",
    "installment_num": "int",
    **dict.fromkeys(LOAN_AMOUNTS, "float"),
    "snapshot_date": "date",
}
DECIMAL_LOAN_TYPES = LOAN_TYPES | dict.fromkeys(LOAN_AMOUNTS, "decimal(18,2)")


def to_silver(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Apply the silver transformation for the given feed."""
    return (
        to_silver_loans(bronze_df)
        if feed.name == LOANS.name
        else to_silver_features(bronze_df, feed)
    )


def to_silver_loans(
    bronze_df: DataFrame, types: Mapping[str, str] = LOAN_TYPES
) -> DataFrame:
    """Cast the loan columns of a batch or streaming DataFrame and add the four delinquency metrics.

    Strings are not cleaned and rows are not deduplicated, so no shuffle is needed.
    """
    return (
        cast_columns(bronze_df, types)
        .withColumn("mob", delinquency.months_on_book())
        .withColumn("installments_missed", delinquency.installments_missed())
        .withColumn("first_missed_date", delinquency.first_missed_date())
        .withColumn("dpd", delinquency.days_past_due())
    )


def conform_key_types(
    df: DataFrame, id_headers: Sequence[str] = ID_HEADERS
) -> DataFrame:
    """Standardize the keys as a string `Customer_ID` and a date `snapshot_date`. Date strings must be year-first."""
    df = cast_columns(rename_keys(df, id_headers), {"Customer_ID": "string"})
    if "snapshot_date" in columns_of_type(df, StringType):
        return df.withColumn("snapshot_date", parse_year_first_date("snapshot_date"))
    return cast_columns(df, {"snapshot_date": "date"})


def clean_features(
    df: DataFrame, feed: Feed, number_columns: Sequence[str] | None = None
) -> DataFrame:
    """Conform keys, clean strings and parse numeric columns in a batch or streaming feature DataFrame.

    `number_columns` are cast to double. By default they are inferred from the feed's column name pattern,
    which can misclassify columns: `Language` ends in `age`, and `total_debt` has no numeric suffix.
    """
    df = conform_key_types(df, feed.id_headers)
    numeric_cols = (
        columns_matching(df, feed.number_headers)
        if number_columns is None
        else number_columns
    )
    string_cols = columns_of_type(df, StringType)
    cleaned_df = df.withColumns(
        {
            name: parse_double(name) if name in numeric_cols else clean(name)
            for name in string_cols
        }
    )
    return cast_columns(cleaned_df, dict.fromkeys(numeric_cols, "double"))


def to_silver_features(
    df: DataFrame,
    feed: Feed,
    number_columns: Sequence[str] | None = None,
    keep_hash: bool = False,
) -> DataFrame:
    """Clean features and deduplicate by key. Cleaning runs first because it can map two IDs to the same value."""
    return deduplicate_by_key(
        clean_features(df, feed, number_columns), ENTITY_KEY, keep_hash=keep_hash
    )


def refine_feed(feed: Feed, mart: Mart, months: Months = DEFAULT_MONTHS) -> JobReport:
    """Rebuild the `months` partitions of the feed's silver table from the matching bronze partitions."""
    bronze_counter = RowCounter(mart.table(feed.bronze_table).read(months))
    df = to_silver(bronze_counter.rows, feed)
    # Loans are not shuffled, so they retain bronze's monthly partitioning and need no rebalance.
    rows_saved = mart.table(feed.silver_table).replace(
        df if feed.name == LOANS.name else rebalance_by_month(df), months
    )
    rows_loaded = bronze_counter.total(rows_saved)
    return JobReport(
        table=feed.silver_table,
        rows_loaded={feed.bronze_table: rows_loaded},
        rows_saved=rows_saved,
        columns_saved=len(df.columns),
        months_built=tuple(months),
        duplicates_removed=rows_loaded - rows_saved,
    ).logged()


def build_silver(
    mart: Mart, months: Months = DEFAULT_MONTHS, feeds: Sequence[Feed] = FEEDS
) -> list[JobReport]:
    """Build the silver tables for the given feeds concurrently."""
    return run_concurrently(
        mart.spark, lambda feed: refine_feed(feed, mart, months), feeds
    )


def backfill_silver(mart: Mart, months: Months = DEFAULT_MONTHS) -> DataFrame:
    """Build only the silver layer and return loaded, removed and saved row counts per table and month."""
    build_silver(mart, months)

    def read_snapshot_dates(table_name: str) -> DataFrame:
        return mart.table(table_name).read(months).select("snapshot_date")

    bronze_dates = {
        feed.silver_table: read_snapshot_dates(feed.bronze_table) for feed in FEEDS
    }
    silver_dates = {
        feed.silver_table: read_snapshot_dates(feed.silver_table) for feed in FEEDS
    }
    dfs_by_metric = {
        "rows_loaded": union_with_source(bronze_dates),
        "rows_saved": union_with_source(silver_dates),
    }
    return count_rows(
        build_table_month_grid(mart.spark, silver_dates, months), dfs_by_metric
    ).selectExpr(
        "table_name",
        "snapshot_date",
        "rows_loaded",
        "rows_loaded - rows_saved AS duplicates_removed",
        "rows_saved",
    )

"""Previews of individual pipeline steps, each applied to a full source dataset.

Use these to debug a stored table by inspecting one step's output without running the rest of the
pipeline. `folder` is a delivery folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanloom.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    ENTITY_KEY,
    FEATURE_FEEDS,
    FINANCIALS,
    LOANS,
    Feed,
)
from loanloom.functions.dates import parse_feed_date, parse_year_first_date
from loanloom.functions.fragments import quoted
from loanloom.functions.numbers import parse_double
from loanloom.functions.text import tidy_underscores
from loanloom.months import DEFAULT_MONTHS, Months, in_months
from loanloom.operators.columns import (
    cast_columns,
    columns_matching,
    columns_of_type,
    rename_keys,
)
from loanloom.operators.dedup import deduplicate_by_key
from loanloom.plans.bronze import ingest_feed, with_feed_date
from loanloom.plans.gold import (
    conform_labels,
    join_features,
    count_labels_by_month,
    with_click_sum,
)
from loanloom.plans.layers import DerivedLayers
from loanloom.plans.silver import LOAN_TYPES, conform_key_types
from loanloom.sources.inputs import Deliveries
from loanloom.sources.mart import Mart


def canonical_id_column(
    spark: SparkSession, folder: str, feed: Feed = CLICKSTREAM
) -> DataFrame:
    """Standardize a feed's id column name using its `id_headers` rule."""
    return rename_keys(Deliveries(spark, folder).feed(feed), feed.id_headers)


def alias_key_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the label store's key columns using the aliases shared by all tables."""
    return rename_keys(Deliveries(spark, folder).labels())


def conform_keys(
    spark: SparkSession, folder: str, feed: Feed = ATTRIBUTES
) -> DataFrame:
    """Rename and cast a feed's key columns using the silver rules."""
    return conform_key_types(Deliveries(spark, folder).feed(feed), feed.id_headers)


def parse_date_mixed(spark: SparkSession, folder: str, feed: Feed = LOANS) -> DataFrame:
    """Return each row's raw key and its date as parsed by the bronze layer."""
    keys_df = canonical_id_column(spark, folder, feed).select(*ENTITY_KEY)
    return keys_df.withColumn("parsed_date", parse_feed_date("snapshot_date"))


def parse_date_ymd(spark: SparkSession, folder: str, feed: Feed = LOANS) -> DataFrame:
    """Return each row's raw key and its date as the silver layer would parse it."""
    keys_df = canonical_id_column(spark, folder, feed).select(*ENTITY_KEY)
    return keys_df.withColumn("parsed_date", parse_year_first_date("snapshot_date"))


def drop_null_dates(
    spark: SparkSession, folder: str, feed: Feed = FINANCIALS
) -> DataFrame:
    """Keep rows with a parseable snapshot date, regardless of the day of the month."""
    return with_feed_date(canonical_id_column(spark, folder, feed)).filter(
        "snapshot_date IS NOT NULL"
    )


def snapshot_filter(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    feed: Feed = LOANS,
) -> DataFrame:
    """Keep rows whose snapshot date exactly matches one of `months`, leaving other values unchanged."""
    return with_feed_date(canonical_id_column(spark, folder, feed)).filter(
        in_months(months)
    )


def snapshot_write(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    feed: Feed = ATTRIBUTES,
) -> DataFrame:
    """Write a feed's snapshots to bronze and read them back."""
    return (
        _build_bronze_mart(spark, folder, feed, months)
        .table(feed.bronze_table)
        .read(months)
    )


def snapshot_scan(
    spark: SparkSession,
    folder: str,
    snapshot: date = DEFAULT_MONTHS[0],
    feed: Feed = FINANCIALS,
) -> DataFrame:
    """Read a single snapshot from a bronze table with multiple partitions."""
    months = sorted({*DEFAULT_MONTHS, snapshot})
    return (
        _build_bronze_mart(spark, folder, feed, months)
        .table(feed.bronze_table)
        .read([snapshot])
    )


def select_by_rule(
    spark: SparkSession, folder: str, feed: Feed = FINANCIALS
) -> DataFrame:
    """Select the keys and the unparsed numeric columns matching the feed's `number_headers` pattern."""
    df = canonical_id_column(spark, folder, feed)
    return df.select(
        *ENTITY_KEY, *map(quoted, columns_matching(df, feed.number_headers))
    )


def parse_number(
    spark: SparkSession, folder: str, feed: Feed = FINANCIALS
) -> DataFrame:
    """Parse the non-key columns from `select_by_rule` as doubles."""
    df = select_by_rule(spark, folder, feed)
    return df.withColumns(
        {name: parse_double(name) for name in df.columns if name not in ENTITY_KEY}
    )


def clean_underscores(
    spark: SparkSession, folder: str, feed: Feed = ATTRIBUTES
) -> DataFrame:
    """Apply only the underscore cleanup to a feed's string columns."""
    df = Deliveries(spark, folder).feed(feed)
    return df.withColumns(
        {name: tidy_underscores(name) for name in columns_of_type(df, StringType)}
    )


def dedup_by_key(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    feed: Feed = ATTRIBUTES,
) -> DataFrame:
    """Deduplicate bronze rows by key before any cleaning."""
    return deduplicate_by_key(
        _derive_layers(spark, folder, months).bronze(feed), ENTITY_KEY
    )


def cast_schema(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Cast bronze loans to their silver types without adding derived columns."""
    return cast_columns(_derive_layers(spark, folder, months).bronze(LOANS), LOAN_TYPES)


def months_on_book(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Return `mob` and its input column for each loan row."""
    return _select_loan_columns(spark, folder, months, "installment_num", "mob")


def installments_missed(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Return `installments_missed` and its input columns for each loan row."""
    return _select_loan_columns(
        spark, folder, months, "due_amt", "overdue_amt", "installments_missed"
    )


def first_missed_date(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Return `first_missed_date` and its input columns for each loan row."""
    return _select_loan_columns(
        spark, folder, months, "installments_missed", "first_missed_date"
    )


def days_past_due(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Return `dpd` and its input columns for each loan row."""
    return _select_loan_columns(
        spark, folder, months, "overdue_amt", "first_missed_date", "dpd"
    )


def label_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return all labels conformed for gold: the typed key, `label` and `label_def`."""
    return conform_labels(Deliveries(spark, folder).labels())


def month_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the range to build: every month start from the earliest label's month through the latest label."""
    span = label_scan(spark, folder).agg(
        F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last")
    )
    return span.selectExpr(
        "explode(sequence(trunc(first, 'month'), last, INTERVAL 1 MONTH)) AS snapshot_date"
    )


def label_coverage(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Report which of `months` gold would build and which it would skip for lack of labels."""
    return count_labels_by_month(Deliveries(spark, folder).labels(), months)


def label_spine_join(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Join the deduplicated labels to the three silver feature tables without adding derived features."""
    layers = _derive_layers(spark, folder, months)
    return join_features(
        layers.gold(feeds=()), [layers.silver(feed) for feed in FEATURE_FEEDS]
    )


def click_sum(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Return total clickstream activity per customer and month, including those without a label."""
    return with_click_sum(
        _derive_layers(spark, folder, months).silver(CLICKSTREAM)
    ).select(*ENTITY_KEY, "click_sum")


def income_per_click(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Return `income_per_click` and its input columns for each labelled customer and month."""
    gold_df = _derive_layers(spark, folder, months).gold([CLICKSTREAM, FINANCIALS])
    return gold_df.select(*ENTITY_KEY, "annual_income", "click_sum", "income_per_click")


def _derive_layers(spark: SparkSession, folder: str, months: Months) -> DerivedLayers:
    return DerivedLayers(Deliveries(spark, folder), months)


def _select_loan_columns(
    spark: SparkSession, folder: str, months: Months, *columns: str
) -> DataFrame:
    return (
        _derive_layers(spark, folder, months)
        .silver(LOANS)
        .select("loan_id", "snapshot_date", *columns)
    )


def _build_bronze_mart(
    spark: SparkSession, folder: str, feed: Feed, months: Months
) -> Mart:
    mart = Mart(spark)
    ingest_feed(Deliveries(spark, folder), feed, mart, months)
    return mart

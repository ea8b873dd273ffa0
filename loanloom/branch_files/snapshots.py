"""Build bronze and silver tables from branch CSV files with schema drift.

Files are located at `<inbox>/<feed>/<delivery number>.csv`. Their columns are stored as maps keyed by exact column
name, so months with different schemas can be read together and names that differ only in case don't collide.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    map_from_arrays,
    max_by,
    regexp_extract,
    struct,
    when,
)

from loanloom.branch_files.conforming import field_at, with_layout
from loanloom.branch_files.records import split_header, split_records
from loanloom.feeds import ENTITY_KEY, FEATURE_FEEDS, Feed
from loanloom.functions.fragments import matches
from loanloom.functions.numbers import double_fragment
from loanloom.functions.text import clean, cleaned_fragment
from loanloom.months import DEFAULT_MONTHS, Months, rebalance_by_month, in_months
from loanloom.operators.reshape import union_with_source
from loanloom.plans.accounting import JobReport, RowCounter
from loanloom.plans.bronze import with_feed_date
from loanloom.runtime import materialize, run_concurrently
from loanloom.sources.files import Folder
from loanloom.sources.mart import Mart
from loanloom.sources.tables import PartitionedTable

log = logging.getLogger(__name__)

QUARANTINE_REASONS = ("bad_quoting", "no_key_columns")


def backfill_branch_files(
    spark: SparkSession,
    inbox: str,
    months: Months = DEFAULT_MONTHS,
    mart_dir: str | None = None,
    feeds: Sequence[Feed] = FEATURE_FEEDS,
) -> DataFrame:
    """Overwrite `months` in each feed's bronze and silver branch tables, and return the silver rows of all feeds.

    Each row lists the names and values of its non-null numeric and text fields, sorted by name.
    """
    mart = Mart(spark, mart_dir)

    def backfill_feed(feed: Feed) -> DataFrame:
        ingest_branch_files(inbox, feed, mart, months)
        return mart.table(refine_branch_records(feed, mart, months).table).read(months)

    def map_to_arrays(field_type: str) -> list[Column]:
        entries = expr(
            f"sort_array(filter(map_entries({field_type}s), entry -> entry.value IS NOT NULL))"
        )
        return [
            entries.key.alias(f"{field_type}_names"),
            entries.value.alias(f"{field_type}_values"),
        ]

    silver_dfs = {
        feed.name: df
        for feed, df in zip(
            feeds, run_concurrently(spark, backfill_feed, feeds), strict=True
        )
    }
    columns = [
        "feed",
        *ENTITY_KEY,
        "records",
        "file_id",
        *map_to_arrays("number"),
        *map_to_arrays("text"),
    ]
    return union_with_source(silver_dfs, "feed").select(columns)


def ingest_branch_files(
    inbox: str, feed: Feed, mart: Mart, months: Months = DEFAULT_MONTHS
) -> JobReport:
    """Write the records for `months` to bronze with their raw `fields`, and quarantine invalid records.

    Each line is parsed independently against its file's header, so an unbalanced quote can't corrupt other lines.
    Unnamed columns are dropped, and only the first occurrence of a duplicate column name is kept.
    """
    records_df = materialize(_records(mart.spark, inbox, feed))
    rejected_df = records_df.filter("reason IS NOT NULL").select(
        "file_id", "record_no", "line", "reason"
    )
    quarantine_table(mart, feed).replace(rejected_df, QUARANTINE_REASONS)
    reason_counts = (
        records_df.groupBy("reason")
        .agg(count("*").alias("lines"), count_distinct("file_id"))
        .collect()
    )
    for reason, line_count, file_count in reason_counts:
        if reason:
            log.warning(
                "%s: quarantined %d lines of %d branch files for %s.",
                feed.name,
                line_count,
                file_count,
                reason,
            )

    valid_df = records_df.filter("reason IS NULL").select(
        *ENTITY_KEY, "file_id", "record_no", "fields"
    )
    rows_saved = mart.table(_table_name("bronze", feed)).replace(
        rebalance_by_month(with_feed_date(valid_df).filter(in_months(months))), months
    )
    rows_loaded = {f"{inbox}/{feed.name}": sum(row.lines for row in reason_counts)}
    return JobReport(
        _table_name("bronze", feed),
        rows_loaded,
        rows_saved,
        len(valid_df.columns),
        tuple(months),
    ).logged()


def refine_branch_records(
    feed: Feed, mart: Mart, months: Months = DEFAULT_MONTHS
) -> JobReport:
    """Write the latest delivered record per key to silver, with parsed `numbers` and cleaned `texts`."""
    bronze_counter = RowCounter(mart.table(_table_name("bronze", feed)).read(months))
    latest_record = max_by(struct("file_id", "fields"), struct("file_id", "record_no"))
    is_number = matches("name", feed.number_headers)

    def transform_fields(predicate: str, value_expr: str) -> str:
        return f"transform_values(map_filter(latest.fields, (name, value) -> {predicate}), (name, value) -> {value_expr})"

    silver_df = (
        bronze_counter.rows.groupBy(
            clean("Customer_ID").alias("Customer_ID"), "snapshot_date"
        )
        .agg(count("*").alias("records"), latest_record.alias("latest"))
        .withColumn(
            "numbers", expr(transform_fields(is_number, double_fragment("value")))
        )
        .withColumn(
            "texts",
            expr(
                transform_fields(
                    f"NOT {is_number}", f"nullif({cleaned_fragment('value')}, '')"
                )
            ),
        )
        .select(*ENTITY_KEY, "records", "latest.file_id", "numbers", "texts")
    )
    rows_saved = mart.table(_table_name("silver", feed)).replace(
        rebalance_by_month(silver_df), months
    )
    rows_loaded = bronze_counter.total(rows_saved)
    return JobReport(
        table=_table_name("silver", feed),
        rows_loaded={_table_name("bronze", feed): rows_loaded},
        rows_saved=rows_saved,
        columns_saved=len(silver_df.columns),
        months_built=tuple(months),
        duplicates_removed=rows_loaded - rows_saved,
    ).logged()


def quarantine_table(mart: Mart, feed: Feed) -> PartitionedTable:
    """Return the feed's quarantine table for badly quoted lines and all lines of files missing a key column."""
    return mart.table(_table_name("quarantine", feed), partition_column="reason")


def _table_name(layer: str, feed: Feed) -> str:
    return f"{layer}_branch_{feed.name}"


def _records(spark: SparkSession, inbox: str, feed: Feed) -> DataFrame:
    """Parse each data line into keys and `fields`. Invalid records carry the raw `line` and a quarantine `reason`."""
    paths = [f"{inbox}/{feed.name}"] if Folder(spark, inbox).holds(feed.name) else []
    files_df = spark.read.text(paths, wholetext=True).select(
        regexp_extract("_metadata.file_name", r"^-?\d+", 0)
        .try_cast("bigint")
        .alias("file_id"),
        lit(feed.name).alias("feed"),
        col("value").alias("csv_text"),
    )
    is_first_occurrence = (
        "array_position(layout.column_name, it.column_name) = it.position"
    )
    value_columns = f"filter(layout, it -> it.role != 'key' AND {is_first_occurrence})"
    layout_df = with_layout(split_header(files_df)).selectExpr(
        "file_id", "id_position", "date_position", "lines", f"{value_columns} AS named"
    )
    reason = expr(
        """CASE WHEN id_position IS NULL OR date_position IS NULL THEN 'no_key_columns'
                            WHEN fields IS NULL THEN 'bad_quoting' END"""
    )
    values = expr("transform(named, it -> try_element_at(fields, it.position))")
    return split_records(layout_df).select(
        field_at("id_position").alias("Customer_ID"),
        field_at("date_position").alias("snapshot_date"),
        "file_id",
        "record_no",
        map_from_arrays("named.column_name", values).alias("fields"),
        when(reason.isNotNull(), col("line")).alias("line"),
        reason.alias("reason"),
    )

"""Entry points that build a table and its upstream dependencies from a delivery folder and return it.

Without `mart_dir`, tables are written to a temporary mart that lasts as long as the Spark application.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEATURE_FEEDS,
    FINANCIALS,
    LOANS,
    Feed,
)
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.plans.backfill import backfill, build_layers
from loanloom.plans.bronze import build_bronze
from loanloom.plans.gold import backfill_gold
from loanloom.plans.layers import StoredLayers
from loanloom.plans.refresh import reload_feed
from loanloom.plans.silver import backfill_silver
from loanloom.quality.report import snapshot_quality
from loanloom.runtime import run_concurrently
from loanloom.sources.inputs import Deliveries
from loanloom.sources.mart import Mart


def silver_loans(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Build typed loan snapshots with months on book, installments missed, first missed date and days past due."""
    return _build_through_silver(spark, folder, [LOANS], months, mart_dir).silver(LOANS)


def silver_clickstream(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Build cleaned clickstream data, one row per customer and month, with every `fe_` feature as a double."""
    return _build_through_silver(spark, folder, [CLICKSTREAM], months, mart_dir).silver(
        CLICKSTREAM
    )


def silver_attributes(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Build cleaned customer attributes, one row per customer and month."""
    return _build_through_silver(spark, folder, [ATTRIBUTES], months, mart_dir).silver(
        ATTRIBUTES
    )


def silver_financials(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Build cleaned customer financials, one row per customer and month."""
    return _build_through_silver(spark, folder, [FINANCIALS], months, mart_dir).silver(
        FINANCIALS
    )


def gold_feature_store(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Build one row per labelled customer and month, with all features, `click_sum` and `income_per_click`."""
    mart = Mart(spark, mart_dir)
    build_layers(Deliveries(spark, folder), mart, months, FEATURE_FEEDS)
    return StoredLayers(mart, months).gold()


def silver_layer_backfill(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Build bronze, then all silver tables, and report the number of duplicates removed."""
    mart = Mart(spark, mart_dir)
    build_bronze(Deliveries(spark, folder), mart, months)
    return backfill_silver(mart, months)


def gold_layer_backfill(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Build silver, then gold, and report which months were built or skipped."""
    mart = _build_through_silver(spark, folder, FEATURE_FEEDS, months, mart_dir).mart
    return backfill_gold(Deliveries(spark, folder).labels(), mart, months)


def whole_mart(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Build all nine tables and return the mart summary."""
    return backfill(Deliveries(spark, folder), Mart(spark, mart_dir), months)


def quality_report(
    spark: SparkSession,
    folder: str,
    snapshot: date = DEFAULT_MONTHS[0],
    mart_dir: str | None = None,
) -> DataFrame:
    """Build one snapshot through all three layers and return its data quality report."""
    mart = Mart(spark, mart_dir)
    build_layers(Deliveries(spark, folder), mart, [snapshot])
    return snapshot_quality(mart, snapshot)


def _build_through_silver(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[Feed],
    months: Months,
    mart_dir: str | None,
) -> StoredLayers:
    deliveries = Deliveries(spark, folder)
    mart = Mart(spark, mart_dir)
    run_concurrently(
        spark, lambda feed: reload_feed(deliveries, feed, mart, months), feeds
    )
    return StoredLayers(mart, months)

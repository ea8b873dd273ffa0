"""Quarantine feed rows with invalid snapshot dates so that upstream providers can be asked to correct them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loanloom.feeds import FEEDS, Feed
from loanloom.functions.dates import parse_feed_date
from loanloom.operators.reshape import union_with_source, union_all
from loanloom.runtime import run_concurrently
from loanloom.sources.inputs import Deliveries
from loanloom.sources.mart import Mart

REJECT_REASONS = ("missing_date", "unparsed_date", "mid_month")


def find_rejects(df: DataFrame) -> DataFrame:
    """Return rows not dated the first of a month, keeping all columns and adding `parsed_date` and `reason`."""
    reason = expr("""
        CASE WHEN parsed_date IS NOT NULL THEN 'mid_month'
             WHEN length(snapshot_date) > 0 THEN 'unparsed_date'
             ELSE 'missing_date'
        END""")
    return (
        df.withColumn("parsed_date", parse_feed_date("snapshot_date"))
        .filter("day(parsed_date) IS DISTINCT FROM 1")
        .withColumn("reason", reason)
    )


def quarantine_feed(deliveries: Deliveries, feed: Feed, mart: Mart) -> DataFrame:
    """Overwrite the feed's quarantine table with its current rejected rows and read them back."""
    table = mart.table(f"quarantine_{feed.name}", partition_column="reason")
    table.replace(find_rejects(deliveries.stamped(feed)), REJECT_REASONS)
    return table.read(REJECT_REASONS)


def rejected_rows(
    spark: SparkSession, folder: str, mart_dir: str | None = None
) -> DataFrame:
    """Quarantine the rejected rows of all four feeds and return them with their raw id and date."""
    deliveries = Deliveries(spark, folder)
    mart = Mart(spark, mart_dir)

    def quarantine_and_report(feed: Feed) -> DataFrame:
        rejected_df = quarantine_feed(deliveries, feed, mart).selectExpr(
            "Customer_ID AS raw_customer_id",
            "snapshot_date AS raw_snapshot_date",
            "parsed_date",
            "reason",
            "received_at",
        )
        return union_with_source({feed.source_table: rejected_df}, "source_table")

    return union_all(run_concurrently(spark, quarantine_and_report, FEEDS))

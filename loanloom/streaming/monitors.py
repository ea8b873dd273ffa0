"""Streaming aggregations that maintain monitoring tables for the incoming feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, expr, isnull, to_date
from pyspark.sql.streaming import StreamingQuery

from loanloom.feeds import FEEDS, LOANS
from loanloom.functions.text import clean
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.plans.bronze import to_bronze, with_feed_date
from loanloom.plans.silver import to_silver_loans
from loanloom.quality.deliveries import GRACE_DAYS, feed_keys
from loanloom.sources.mart import Mart
from loanloom.streaming.runner import (
    DeliveryStreams,
    use_large_state_settings,
    use_small_state_settings,
)

HEALTH_TABLE = "monitors_feed_health"
WATCHLIST_TABLE = "monitors_arrears_watchlist"


def compute_daily_health(keys_df: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Count total rows, invalid dates, missing IDs and late-arriving rows per feed and delivery date."""
    df = with_feed_date(keys_df).withColumn("received_day", to_date("received_at"))
    return df.groupBy("source_table", "received_day").agg(
        count("*").alias("row_count"),
        count_if(isnull("snapshot_date")).alias("bad_dates"),
        count_if(isnull(clean("Customer_ID"))).alias("missing_ids"),
        count_if(datediff("received_day", "snapshot_date") > grace_days).alias(
            "late_rows"
        ),
    )


def start_feed_health(streams: DeliveryStreams, mart: Mart) -> list[StreamingQuery]:
    """Maintain the daily feed health table. It grows by only four rows a day, so each micro-batch rewrites it."""
    table = mart.table(HEALTH_TABLE, partition_column="source_table")

    def write_batch(counts_df: DataFrame, _batch_id: int) -> None:
        table.overwrite(counts_df.repartition("source_table"))

    writer = (
        compute_daily_health(feed_keys(streams))
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
    )
    with use_small_state_settings(mart.spark):
        return [streams.start(writer, mart, HEALTH_TABLE)]


def read_feed_health(mart: Mart) -> DataFrame:
    """Read the daily feed health counts as of the last completed micro-batch."""
    table = mart.table(HEALTH_TABLE, partition_column="source_table")
    return table.read([feed.source_table for feed in FEEDS], missing_ok=True)


def find_delinquent_loans(silver_loans: DataFrame) -> DataFrame:
    """Return one row per loan that has ever been past due, flagging those still past due in their latest month.

    A month is delinquent if any of the loan's rows for it has a positive `dpd`, so duplicates don't affect the result.
    """
    return (
        silver_loans.filter("loan_id IS NOT NULL")
        .groupBy("loan_id")
        .agg(
            expr("collect_set(if(dpd > 0, snapshot_date, NULL)) AS late_dates"),
            F.max("dpd").alias("max_dpd"),
            F.max("snapshot_date").alias("last_seen_date"),
        )
        .filter("max_dpd > 0")
        .selectExpr(
            "loan_id",
            "array_min(late_dates) AS first_late_date",
            "array_max(late_dates) AS last_late_date",
            "size(late_dates) AS late_months",
            "max_dpd",
            "last_seen_date",
            "last_seen_date = array_max(late_dates) AS still_late",
        )
    )


def start_arrears_watchlist(
    streams: DeliveryStreams, mart: Mart, months: Months = DEFAULT_MONTHS
) -> list[StreamingQuery]:
    """Maintain the arrears watchlist. Each micro-batch upserts only the delinquent loans that received new rows."""
    watchlist = mart.keyed_table(WATCHLIST_TABLE, "loan_id")
    loans_df = to_silver_loans(to_bronze(streams.feed(LOANS), LOANS, months))
    writer = find_delinquent_loans(loans_df).writeStream.outputMode("update")
    with use_large_state_settings(mart.spark):
        return [
            streams.start(
                writer.foreachBatch(lambda df, _: watchlist.upsert(df)),
                mart,
                WATCHLIST_TABLE,
            )
        ]


def read_watchlist(mart: Mart) -> DataFrame:
    """Read the watchlist as of the last completed micro-batch."""
    return mart.keyed_table(WATCHLIST_TABLE, "loan_id").read()

"""Data quality reports on raw inputs. `folder` is a raw input directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lead,
    lit,
    trunc,
)

from loanloom.feeds import ENTITY_KEY, FEEDS, LABEL_STORE, Feed
from loanloom.functions.dates import parse_feed_date, parse_year_first_date
from loanloom.months import DEFAULT_MONTHS, Months, in_months
from loanloom.operators.reshape import union_with_source, union_all
from loanloom.plans.bronze import with_feed_date
from loanloom.plans.gold import conform_labels
from loanloom.runtime import run_concurrently
from loanloom.sources.inputs import Deliveries

# Rows received more than this many days after their snapshot date count as late arrivals.
GRACE_DAYS = 3


def feed_keys(deliveries: Deliveries) -> DataFrame:
    """Return `source_table`, customer ID, raw date string and `received_at` for every row of the four feeds."""

    def select_keys(feed: Feed) -> DataFrame:
        return deliveries.stamped(feed).selectExpr(
            f"'{feed.source_table}' AS source_table", *ENTITY_KEY, "received_at"
        )

    return union_all(run_concurrently(deliveries.spark, select_keys, FEEDS))


def label_keys(deliveries: Deliveries) -> DataFrame:
    """Return the same columns as `feed_keys` for the label store, with `snapshot_date` already typed as a date."""
    keys_df = conform_labels(deliveries.table(LABEL_STORE), keep=["received_at"])
    return union_with_source({LABEL_STORE: keys_df}, "source_table")


def parse_snapshot_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct date string in the feeds with its row count and its bronze and silver parse results."""
    date_counts_df = (
        feed_keys(Deliveries(spark, folder)).groupBy("snapshot_date").count()
    )
    return date_counts_df.select(
        col("snapshot_date").alias("raw_date"),
        parse_feed_date("snapshot_date").alias("bronze_date"),
        parse_year_first_date("snapshot_date").alias("silver_date"),
        col("count").alias("row_count"),
    )


def snapshot_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Count first-of-month and mid-month rows for every month in each input's range, and flag missing snapshots."""
    deliveries = Deliveries(spark, folder)
    group_cols = ["source_table", "snapshot_date"]
    # Aggregate first so that each distinct date string is parsed only once.
    daily_df = with_feed_date(feed_keys(deliveries).groupBy(*group_cols).count())
    daily_df = daily_df.unionByName(label_keys(deliveries).groupBy(*group_cols).count())
    monthly_df = daily_df.groupBy(
        "source_table", trunc("snapshot_date", "month").alias("month")
    ).agg(
        expr("sum(if(day(snapshot_date) = 1, count, 0)) AS on_first"),
        expr("sum(if(day(snapshot_date) > 1, count, 0)) AS after_first"),
    )
    # Fill gaps by expanding each month up to the next one with data. The explode drops rows with a null date.
    next_month = lead("month").over(Window.partitionBy("source_table").orderBy("month"))
    return (
        monthly_df.withColumn("through", coalesce(add_months(next_month, -1), "month"))
        .withColumn(
            "snapshot_date", expr("explode(sequence(month, through, INTERVAL 1 MONTH))")
        )
        .selectExpr(
            "source_table",
            "snapshot_date",
            "if(snapshot_date = month, on_first, 0) AS snapshot_rows",
            "if(snapshot_date = month, after_first, 0) AS mid_month_rows",
        )
        .withColumn("status", expr("if(snapshot_rows > 0, 'present', 'missing')"))
    )


def late_arrival_profile(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Profile arrival delay in days per input and snapshot, to help decide when a snapshot is complete enough.

    The median and 99th percentile are exact, computed from a histogram with one row per day of delay.
    """
    deliveries = Deliveries(spark, folder)
    group_cols = ["source_table", "snapshot_date"]
    keys_df = (
        with_feed_date(feed_keys(deliveries))
        .unionByName(label_keys(deliveries))
        .filter(in_months(months))
    )
    histogram_df = keys_df.groupBy(
        *group_cols, datediff("received_at", "snapshot_date").alias("delay")
    ).count()
    snapshot_window = Window.partitionBy(*group_cols)
    return (
        histogram_df.withColumn(
            "arrived", F.sum("count").over(snapshot_window.orderBy("delay"))
        )
        .withColumn("row_count", F.sum("count").over(snapshot_window))
        .groupBy(*group_cols, "row_count")
        .agg(
            expr(f"sum(if(delay > {grace_days}, count, 0)) AS late_rows"),
            expr("min(delay) FILTER (WHERE 2 * arrived >= row_count) AS median_days"),
            expr(
                "min(delay) FILTER (WHERE 100 * arrived >= 99 * row_count) AS p99_days"
            ),
            F.max("delay").alias("max_days"),
        )
    )


def approx_hot_customers(
    spark: SparkSession, folder: str, min_percent: int = 1
) -> DataFrame:
    """Find hot keys: customer IDs with at least `min_percent` of an input's rows, such as shared or fleet accounts.

    A fixed-size frequent-items sketch of each input yields candidates with no false negatives. A second
    pass counts only those candidates, which avoids shuffling the full set of IDs.
    """
    deliveries = Deliveries(spark, folder)
    ids_df = (
        feed_keys(deliveries)
        .drop("snapshot_date")
        .unionByName(label_keys(deliveries).drop("snapshot_date"))
    )
    non_null_ids_df = ids_df.filter("Customer_ID IS NOT NULL")
    sketches = {
        name: non_null_ids_df.filter(col("source_table") == name).freqItems(
            ["Customer_ID"], min_percent / 200
        )
        for name in (*(feed.source_table for feed in FEEDS), LABEL_STORE)
    }
    # Each sketch holds at most 200 / min_percent IDs, so the candidates are small enough to broadcast.
    candidates_df = union_with_source(sketches, "source_table").select(
        "source_table",
        explode("Customer_ID_freqItems").alias("Customer_ID"),
        lit(True).alias("candidate"),
    )
    return (
        ids_df.join(broadcast(candidates_df), ["source_table", "Customer_ID"], "left")
        .groupBy(
            "source_table",
            expr("if(candidate, Customer_ID, NULL)").alias("Customer_ID"),
        )
        .agg(count("*").alias("approx_rows"))
        .withColumn(
            "total_rows", F.sum("approx_rows").over(Window.partitionBy("source_table"))
        )
        .filter(
            f"Customer_ID IS NOT NULL AND 100 * approx_rows >= {min_percent} * total_rows"
        )
    )

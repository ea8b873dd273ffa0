"""Append-only ingestion streams. Spark's file sink writes each row exactly once, even across restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, day, when
from pyspark.sql.streaming import StreamingQuery

from loanloom.feeds import FEEDS, LOANS, Feed
from loanloom.functions.dates import parse_feed_date
from loanloom.months import DEFAULT_MONTHS, Months, in_months
from loanloom.operators.reshape import union_with_source, union_all
from loanloom.plans.bronze import to_bronze
from loanloom.plans.silver import to_silver_loans
from loanloom.sources.mart import Mart
from loanloom.sources.tables import PartitionedTable
from loanloom.streaming.runner import DeliveryStreams

REJECT_OUTCOMES = ("no_date", "mid_month", "out_of_range")


def start_bronze_ingest(
    streams: DeliveryStreams,
    mart: Mart,
    months: Months = DEFAULT_MONTHS,
    feeds: Sequence[Feed] = FEEDS,
) -> list[StreamingQuery]:
    """Append each feed's rows for `months` to its bronze table, and all other rows to its rejects table."""
    sinks = {}
    for feed in feeds:
        sinks[feed.bronze_table] = mart.table(feed.bronze_table).appender(
            to_bronze(streams.feed(feed), feed, months)
        )
        sinks[f"aside_{feed.name}"] = get_rejects_table(mart, feed).appender(
            find_rejected_rows(streams.stamped(feed), months)
        )
    return [streams.start(sink, mart, name) for name, sink in sinks.items()]


def start_silver_loans(
    streams: DeliveryStreams, mart: Mart, months: Months = DEFAULT_MONTHS
) -> list[StreamingQuery]:
    """Append loan rows with their delinquency metrics to the silver table, partitioned by snapshot month."""
    loans_df = to_silver_loans(to_bronze(streams.feed(LOANS), LOANS, months))
    return [
        streams.start(
            mart.table(LOANS.silver_table).appender(loans_df), mart, LOANS.silver_table
        )
    ]


def find_rejected_rows(df: DataFrame, months: Months = DEFAULT_MONTHS) -> DataFrame:
    """Return the raw rows whose snapshot date matches none of `months`, with the rejection reason in `outcome`."""
    date_col = col("parsed_date")
    outcome = (
        when(date_col.isNull(), "no_date")
        .when(day(date_col) > 1, "mid_month")
        .otherwise("out_of_range")
    )
    return (
        df.withColumn("parsed_date", parse_feed_date("snapshot_date"))
        .filter(~in_months(months, "parsed_date").eqNullSafe(True))
        .withColumn("outcome", outcome)
    )


def get_rejects_table(mart: Mart, feed: Feed) -> PartitionedTable:
    """Return the table that stores the output of `find_rejected_rows` for a feed."""
    return mart.table(f"aside_{feed.name}", partition_column="outcome")


def count_ingest_outcomes(
    mart: Mart, months: Months = DEFAULT_MONTHS, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Count each feed's `stored` rows by month, and its rejected rows by outcome with a null snapshot date."""

    def read_outcomes(feed: Feed) -> DataFrame:
        stored_df = (
            mart.table(feed.bronze_table)
            .read(months)
            .selectExpr("'stored' AS outcome", "snapshot_date")
        )
        return union_all(
            [
                stored_df,
                get_rejects_table(mart, feed).read(REJECT_OUTCOMES).select("outcome"),
            ]
        )

    outcomes_df = union_with_source(
        {feed.bronze_table: read_outcomes(feed) for feed in feeds}
    )
    return outcomes_df.groupBy("table_name", "outcome", "snapshot_date").agg(
        count("*").alias("row_count")
    )

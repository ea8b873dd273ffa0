"""Persisted profile table with each customer's latest attributes and financials."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from loanloom.feeds import ATTRIBUTES, ENTITY_KEY, FINANCIALS, Feed
from loanloom.months import Months, in_months, month_starts
from loanloom.operators.reshape import union_all
from loanloom.plans.layers import open_layers
from loanloom.runtime import run_concurrently
from loanloom.sources.mart import Mart
from loanloom.sources.tables import KeyedTable

PROFILE_TABLE = "customers_profiles"

# Profile columns taken from the customer's latest row in each silver table.
PROFILE_COLUMNS = {
    ATTRIBUTES: ("full_name", "age", "occupation", "bureau_score"),
    FINANCIALS: ("annual_income", "credit_limit", "credit_mix"),
}

# Out-of-order batches: H1, Q4, then a late-arriving Q3.
DEFAULT_BATCHES = (
    month_starts("2023-01-01", "2023-06-01"),
    month_starts("2023-10-01", "2023-12-01"),
    month_starts("2023-07-01", "2023-09-01"),
)


def profile_table(mart: Mart) -> KeyedTable:
    return mart.keyed_table(
        PROFILE_TABLE, "Customer_ID", resolve=_resolve_latest_per_feed
    )


def merge_profiles(
    profiles: KeyedTable, attributes_df: DataFrame, financials_df: DataFrame
) -> None:
    """Upsert silver snapshots into the `profile_table`.

    Each feed's columns are replaced only by a newer snapshot, so batches can be replayed or arrive out of order.
    """
    feed_dfs = [
        _select_profile_columns(attributes_df, ATTRIBUTES),
        _select_profile_columns(financials_df, FINANCIALS),
    ]
    profiles.upsert(union_all(feed_dfs).filter("Customer_ID IS NOT NULL"))


def customer_profile_merge(
    spark: SparkSession,
    folder: str,
    batches: Sequence[Months] = DEFAULT_BATCHES,
    mart_dir: str | None = None,
) -> DataFrame:
    """Upsert each batch of months from a mart or deliveries folder, and return the stored profiles.

    Without `mart_dir`, the table exists only for the lifetime of the Spark application.
    """
    layers = open_layers(
        spark, folder, sorted({month for batch in batches for month in batch})
    )

    def load_snapshots(feed: Feed) -> DataFrame:
        return layers.reusable(
            layers.silver(feed).select(*ENTITY_KEY, *PROFILE_COLUMNS[feed])
        )

    attributes_df, financials_df = run_concurrently(
        spark, load_snapshots, [ATTRIBUTES, FINANCIALS]
    )
    profiles = profile_table(Mart(spark, mart_dir))
    for batch in batches:
        merge_profiles(
            profiles,
            attributes_df.filter(in_months(batch)),
            financials_df.filter(in_months(batch)),
        )
    return profiles.read()


def _select_profile_columns(silver_df: DataFrame, feed: Feed) -> DataFrame:
    return silver_df.selectExpr(
        "Customer_ID", f"snapshot_date AS {feed.name}_date", *PROFILE_COLUMNS[feed]
    )


def _resolve_latest_per_feed(profiles: DataFrame) -> DataFrame:
    # Structs compare by their first field, the date. A missing feed has a null date, which sorts lowest.
    latest_exprs = (
        F.max(struct(f"{feed.name}_date", *columns)).alias(feed.name)
        for feed, columns in PROFILE_COLUMNS.items()
    )
    merged_df = profiles.groupBy("Customer_ID").agg(*latest_exprs)
    return merged_df.select(
        "Customer_ID", *(f"{feed.name}.*" for feed in PROFILE_COLUMNS)
    )

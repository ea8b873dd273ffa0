"""Record linkage for customers who share identity or contact details."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, pmod

from loanloom.feeds import ATTRIBUTES
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.components import find_connected_components
from loanloom.operators.joins import (
    HOT_KEY_ROWS,
    NUM_SALT_BUCKETS,
    hottest,
    salted_left_join,
)
from loanloom.operators.reshape import unpivot_columns
from loanloom.plans.layers import open_layers

LINKING_COLUMNS = ("national_ref", "contact_ref")


def linked_customers(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    columns: Sequence[str] = LINKING_COLUMNS,
) -> DataFrame:
    """Find duplicate or related customers missed by key-based deduplication in a mart or deliveries folder."""
    layers = open_layers(spark, folder, months)
    identifiers_df = (
        layers.silver(ATTRIBUTES)
        .filter("Customer_ID IS NOT NULL")
        .select("Customer_ID", *columns)
    )
    return group_customers(layers.reusable(identifiers_df), columns)


def group_customers(
    identifiers_df: DataFrame,
    columns: Sequence[str] = LINKING_COLUMNS,
    hot_size: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Assign each customer a `group_id` (the minimum customer ID in the group) and a `group_size`.

    Customers are linked if they have ever had the same value in one of `columns`, and each group is a
    connected component of those links. Values without a digit are treated as placeholders and ignored.
    """
    components_df = find_connected_components(
        _build_edges(identifiers_df, columns), hot_size
    ).toDF("Customer_ID", "group_id")
    non_root_counts_df = components_df.groupBy("group_id").count()
    customers_df = (
        identifiers_df.select("Customer_ID")
        .distinct()
        .join(components_df, "Customer_ID", "left")
        .withColumn("group_id", coalesce("group_id", "Customer_ID"))
    )
    hot_keys = hottest(non_root_counts_df, "group_id", hot_size)
    return salted_left_join(
        customers_df,
        non_root_counts_df,
        ["group_id"],
        hot_keys,
        spread_by="Customer_ID",
    ).selectExpr("Customer_ID", "group_id", "1 + coalesce(count, 0) AS group_size")


def _build_edges(identifiers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a spanning tree over the customers sharing each value, with one edge per customer instead of per pair.

    Customers are hashed into salt buckets and linked to the minimum ID in their bucket. Only those bucket
    leaders are then linked to the overall minimum, so a widely shared value never overloads a single task.
    """
    values_df = unpivot_columns(identifiers_df, columns, keep=["Customer_ID"]).filter(
        "value RLIKE '[0-9]'"
    )
    bucket_window = Window.partitionBy(
        "column_name", "value", pmod(F.hash("Customer_ID"), lit(NUM_SALT_BUCKETS))
    )
    # Null for bucket leaders, so they share a window partition while every other customer gets their own.
    non_leader_id = nullif("Customer_ID", "leader")
    parent_id = F.min("leader").over(
        Window.partitionBy("column_name", "value", non_leader_id)
    )
    return values_df.withColumn(
        "leader", F.min("Customer_ID").over(bucket_window)
    ).select("Customer_ID", parent_id)

"""SCD Type 2 history built from monthly attribute snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lag, lead, struct

from loanloom.feeds import ATTRIBUTES
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.plans.layers import open_layers

TRACKED_COLUMNS = ("occupation", "contact_ref", "dependant_count")


def attribute_history(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Return one row per customer and version of the `tracked` attributes, valid until the next version starts.

    Change detection is null-safe. A missing month doesn't close a version, and reverting to earlier values starts
    a new one. Silver has one row per customer and month, which bounds the size of every window partition.
    """
    customer_window = Window.partitionBy("Customer_ID")
    snapshot_window = customer_window.orderBy("snapshot_date")
    tracked_values = struct(*tracked)
    return (
        open_layers(spark, folder, months)
        .silver(ATTRIBUTES)
        .filter("Customer_ID IS NOT NULL")
        .withColumn(
            "changed",
            ~tracked_values.eqNullSafe(lag(tracked_values).over(snapshot_window)),
        )
        .withColumn("version_no", count_if("changed").over(snapshot_window).cast("int"))
        .groupBy("Customer_ID", "version_no", *tracked)
        .agg(F.min("snapshot_date").alias("valid_from"), count("*").alias("snapshots"))
        .withColumn(
            "valid_to", lead("valid_from").over(customer_window.orderBy("version_no"))
        )
        .select(
            "Customer_ID", "version_no", "valid_from", "valid_to", *tracked, "snapshots"
        )
    )

"""Feature store label analysis: class balance, conflicting labels and comparison with loan arrears."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    lit,
)

from loanloom.feeds import ENTITY_KEY, LOANS
from loanloom.functions.delinquency import STAGES
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.profiling import count_labels
from loanloom.plans.gold import filter_labels_by_month
from loanloom.plans.layers import open_layers
from loanloom.portfolio.panel import loan_month_panel, to_panel
from loanloom.sources.inputs import Deliveries


def class_balance(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Return each label's row count and percentage of the feature store, per month and overall (null date)."""
    return count_labels(open_layers(spark, folder, months).gold(feeds=()))


def label_counts(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Count feature store rows per label, ordered by label with nulls first."""
    overall_df = class_balance(spark, folder, months).filter("snapshot_date IS NULL")
    return overall_df.select("label", "row_count").orderBy("label")


def conflicting_labels(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Return customer-months with conflicting labels in a folder of deliveries, and the label that gold keeps."""
    return (
        filter_labels_by_month(
            Deliveries(spark, folder).labels(),
            months,
            keep=["label", "label_def", "loan_id"],
        )
        .groupBy(*ENTITY_KEY)
        .agg(
            count("*").alias("row_count"),
            count_if(col("label") == 1).alias("positives"),
            count_distinct("loan_id").alias("loans"),
            count_distinct("label_def").alias("definitions"),
            F.min("label").alias("kept_label"),
            F.max("label").alias("largest_label"),
        )
        .filter("kept_label < largest_label")
        .drop("largest_label")
    )


def label_vs_arrears(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Cross-tabulate the supplied labels against each customer's worst arrears stage in the same month."""
    layers = open_layers(spark, folder, months)
    stages = lit(list(STAGES))
    max_severity = F.max(array_position(stages, col("stage"))).cast("int")
    worst_stage_df = (
        to_panel(layers.silver(LOANS))
        .groupBy(*ENTITY_KEY)
        .agg(element_at(stages, max_severity).alias("worst_stage"))
    )
    label_total = F.sum("row_count").over(Window.partitionBy("label_def", "label"))
    return (
        layers.gold(feeds=())
        .join(worst_stage_df, list(ENTITY_KEY), "left")
        .fillna({"worst_stage": "no_loan"})
        .groupBy("label_def", "label", "worst_stage")
        .agg(count("*").alias("row_count"))
        .withColumn("share", col("row_count") / label_total)
    )


def arrears_labels(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    days_past_due: int = 30,
    months_on_book: int = 6,
) -> DataFrame:
    """Derive a label store from the loan feed, to pass to `build_gold` when no external labels are available.

    Each loan is observed at `months_on_book` and labelled 1 if it is at least `days_past_due` days overdue.
    The label is null if the first missed payment date can't be determined.
    """
    observations_df = loan_month_panel(spark, folder, months).filter(
        col("mob") == months_on_book
    )
    return observations_df.select(
        *ENTITY_KEY,
        (col("dpd") >= days_past_due).cast("int").alias("label"),
        lit(f"{days_past_due}dpd_{months_on_book}mob").alias("label_def"),
        "loan_id",
    )

"""Borrower-level portfolio reports. `folder` is a built mart or a raw input directory.

Loans are aggregated by borrower and month before any join or window. This avoids data skew from fleet
accounts that hold a large share of all loans.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number

from loanloom.feeds import ATTRIBUTES, ENTITY_KEY, FINANCIALS, LOANS
from loanloom.functions.numbers import total
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.joins import join_as_of
from loanloom.plans.gold import attach_features
from loanloom.plans.layers import open_layers
from loanloom.portfolio.panel import loan_month_panel, to_panel


def compute_exposure(panel_df: DataFrame) -> DataFrame:
    """Aggregate loan counts, maximum days past due and total amounts per customer and month."""
    return panel_df.groupBy(*ENTITY_KEY).agg(
        count("*").alias("loans"),
        count_if(col("dpd") > 0).alias("late_loans"),
        F.max("dpd").alias("max_dpd"),
        total("balance").alias("total_balance"),
        total("due_amt").alias("total_due"),
        total("overdue_amt").alias("total_overdue"),
    )


def borrower_monthly_view(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Join each borrower's monthly exposure to that month's main features, including unlabelled borrowers."""
    layers = open_layers(spark, folder, months)
    exposure_df = compute_exposure(to_panel(layers.silver(LOANS))).filter(
        "Customer_ID IS NOT NULL"
    )
    return attach_features(exposure_df, layers.features()).selectExpr(
        *exposure_df.columns,
        "bureau_score",
        "annual_income",
        "click_sum",
        "income_per_click",
        "if(annual_income > 0, 12 * total_due / annual_income, NULL) AS due_to_income",
    )


def top_overdue_customers(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS, places: int = 20
) -> DataFrame:
    """Return each month's top borrowers by overdue amount, with their share of the monthly total.

    Ties are broken by customer ID.
    """
    overdue_df = compute_exposure(
        loan_month_panel(spark, folder, months).filter(
            "Customer_ID IS NOT NULL AND overdue_amt > 0"
        )
    )
    monthly_totals_df = overdue_df.groupBy("snapshot_date").agg(
        F.sum("total_overdue").alias("month_overdue")
    )
    # Spark applies the rank limit before the shuffle, so each window partition holds only each task's top rows.
    rank_window = Window.partitionBy("snapshot_date").orderBy(
        desc("total_overdue"), "Customer_ID"
    )
    return (
        overdue_df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(monthly_totals_df, "snapshot_date")
        .selectExpr(
            "snapshot_date",
            "place",
            "Customer_ID",
            "loans AS overdue_loans",
            "total_overdue",
            "total_overdue / month_overdue AS overdue_share",
        )
    )


def arrears_by_segment(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Aggregate monthly arrears by the borrower's occupation and credit mix as of each snapshot date."""
    layers = open_layers(spark, folder, months)
    history_dfs = [
        layers.silver(ATTRIBUTES).select(*ENTITY_KEY, "occupation"),
        layers.silver(FINANCIALS).select(*ENTITY_KEY, "credit_mix"),
    ]
    return (
        join_as_of(compute_exposure(to_panel(layers.silver(LOANS))), history_dfs)
        .groupBy("snapshot_date", "occupation", "credit_mix")
        .agg(
            F.sum("loans").alias("loans"),
            F.sum("late_loans").alias("late_loans"),
            (F.sum("late_loans") / F.sum("loans")).alias("late_rate"),
            F.sum("total_overdue").alias("total_overdue"),
        )
    )

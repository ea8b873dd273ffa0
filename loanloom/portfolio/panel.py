"""The loan panel: one row per loan and month.

Rows are deduplicated here, with a partial limit before the shuffle, so downstream windows partitioned
by loan hold at most one row per month.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import add_months, lead, when

from loanloom.feeds import LOANS
from loanloom.functions import delinquency
from loanloom.functions.text import clean
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.dedup import deduplicate_by_key
from loanloom.plans.layers import open_layers

PANEL_KEY = ("loan_id", "snapshot_date")


def to_panel(silver_loans_df: DataFrame) -> DataFrame:
    """Clean customer IDs, deduplicate silver loans to one intact row per loan and month, and add an arrears `stage`."""
    loans_df = silver_loans_df.filter("loan_id IS NOT NULL").withColumn(
        "Customer_ID", clean("Customer_ID")
    )
    # Delinquency metrics are derived from the other columns, so they never break a tie.
    tie_breakers = [
        name
        for name in loans_df.columns
        if name not in (*PANEL_KEY, *delinquency.MEASURES)
    ]
    return deduplicate_by_key(loans_df, PANEL_KEY, tie_breakers).withColumn(
        "stage", delinquency.arrears_stage()
    )


def loan_month_panel(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Load the loan panel from a built mart or a raw input directory. Missing months are not filled in."""
    return to_panel(open_layers(spark, folder, months).silver(LOANS))


def loan_history_window() -> WindowSpec:
    """Return a window partitioned by loan and ordered by snapshot date."""
    return Window.partitionBy("loan_id").orderBy("snapshot_date")


def value_at_month_offset(column: str, offset: int) -> Column:
    """Return the loan's value in the next (`offset` 1) or previous (-1) calendar month, or null if it has no row."""
    window = loan_history_window()
    is_adjacent = lead("snapshot_date", offset).over(window) == add_months(
        "snapshot_date", offset
    )
    return when(is_adjacent, lead(column, offset).over(window))

"""Variants of the silver transformations that bypass bronze or use decimal amounts. Results are not persisted."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanloom.feeds import ENTITY_KEY, FINANCIALS, LOANS, Feed
from loanloom.functions.delinquency import installments_missed
from loanloom.functions.numbers import parse_amount
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.plans.layers import open_layers
from loanloom.plans.silver import (
    DECIMAL_LOAN_TYPES,
    LOAN_AMOUNTS,
    to_silver_features,
    to_silver_loans,
)
from loanloom.sources.inputs import Deliveries


def silver_standalone(
    spark: SparkSession, folder: str, feed: Feed = FINANCIALS
) -> DataFrame:
    """Apply the silver transformation directly to a raw feature table.

    Rows are not filtered by date; dates that are not in year-first format become null.
    """
    return to_silver_features(Deliveries(spark, folder).feed(feed), feed)


def silver_loans_decimal(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    types: Mapping[str, str] = DECIMAL_LOAN_TYPES,
) -> DataFrame:
    """Compute delinquency metrics from decimal amounts.

    `float_differs` flags rows where 32-bit floats give a different `installments_missed`.
    """
    float_cols = {
        "float_overdue": parse_amount("overdue_amt"),
        "float_due": parse_amount("due_amt"),
    }
    loans_df = to_silver_loans(
        open_layers(spark, folder, months).bronze(LOANS).withColumns(float_cols), types
    )
    float_differs = installments_missed("float_overdue", "float_due") != col(
        "installments_missed"
    )
    return loans_df.select(
        "loan_id",
        *ENTITY_KEY,
        *LOAN_AMOUNTS,
        "installments_missed",
        "first_missed_date",
        "dpd",
        float_differs.alias("float_differs"),
    )

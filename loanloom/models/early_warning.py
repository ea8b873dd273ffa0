"""Early warning model that predicts which current loans will be in arrears next month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lag
from pyspark.sql.types import NumericType

from loanloom.feeds import ENTITY_KEY, FEATURE_FEEDS, LOANS
from loanloom.functions.fragments import quoted
from loanloom.models.default_risk import (
    CATEGORICAL_COLUMNS,
    MONETARY_COLUMNS,
    TRAINED_THROUGH,
)
from loanloom.models.risk_model import train
from loanloom.models.terms import Features
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.columns import columns_of_type
from loanloom.operators.joins import hottest, join_as_of, salted_left_join
from loanloom.plans.layers import Layers, open_layers
from loanloom.portfolio.panel import (
    PANEL_KEY,
    loan_history_window,
    value_at_month_offset,
    to_panel,
)
from loanloom.runtime import materialize


def next_month_arrears_scores(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    trained_through: date = TRAINED_THROUGH,
) -> DataFrame:
    """Train on the months through `trained_through` and predict next-month arrears risk for later current loans.

    `folder` is a built mart or a raw delivery directory. `score` is the predicted probability, and `fell_behind`
    is the observed outcome, or null if next month's data is missing.
    """
    loans_df = materialize(current_loans(open_layers(spark, folder, months)))
    numeric_cols = [
        name for name in columns_of_type(loans_df, NumericType) if name != "fell_behind"
    ]
    categorical_cols = [
        name for name in CATEGORICAL_COLUMNS if name in loans_df.columns
    ]
    features = Features(
        numeric_cols,
        categorical_cols,
        long_tailed=(*MONETARY_COLUMNS, "loan_amt", "due_amt", "balance"),
    )

    is_holdout = col("snapshot_date") > trained_through
    model = train(loans_df.filter(~is_holdout), "fell_behind", features)
    return loans_df.filter(is_holdout).select(
        *PANEL_KEY, "fell_behind", model.score().alias("score")
    )


def current_loans(layers: Layers) -> DataFrame:
    """Return one row per current loan and month, with point-in-time features and the next-month `fell_behind` label."""
    loans_df = materialize(_with_payment_history(to_panel(layers.silver(LOANS))))
    borrowers_df = loans_df.groupBy(*ENTITY_KEY).agg(
        avg("late").alias("borrower_late_share")
    )
    features_df = join_as_of(
        borrowers_df,
        [_select_model_columns(layers.silver(feed)) for feed in FEATURE_FEEDS],
    )

    # Fill null IDs with "" so they can be salted if skewed. Cleaned IDs are never empty, so these stay unmatched.
    current_df = (
        loans_df.filter("stage = 'current'")
        .drop("stage", "late")
        .fillna({"Customer_ID": ""})
    )
    hot_keys = hottest(current_df.groupBy("Customer_ID").count(), "Customer_ID")
    return salted_left_join(
        current_df, features_df, ENTITY_KEY, hot_keys, spread_by="loan_id"
    ).drop("Customer_ID")


def _with_payment_history(panel_df: DataFrame) -> DataFrame:
    history_window = loan_history_window()
    return panel_df.withColumn("late", expr("if(overdue_amt > 0, 1, 0)")).select(
        *PANEL_KEY,
        "Customer_ID",
        "stage",
        "late",
        "tenure",
        "mob",
        "loan_amt",
        "due_amt",
        "balance",
        avg("late").over(history_window).alias("late_share_so_far"),
        lag("late").over(history_window).alias("late_last_time"),
        (value_at_month_offset("overdue_amt", 1) > 0).cast("int").alias("fell_behind"),
    )


def _select_model_columns(df: DataFrame) -> DataFrame:
    feature_cols = [
        *columns_of_type(df, NumericType),
        *(name for name in CATEGORICAL_COLUMNS if name in df.columns),
    ]
    return df.selectExpr(*ENTITY_KEY, *map(quoted, feature_cols))

"""Rolling-window features from loan history (which the feature store doesn't use) and clickstream data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    month,
    when,
    year,
)

from loanloom.feeds import CLICKSTREAM, ENTITY_KEY, LOANS
from loanloom.months import DEFAULT_MONTHS, Months, in_months
from loanloom.operators.reshape import union_all
from loanloom.plans.gold import with_click_sum
from loanloom.plans.layers import open_layers
from loanloom.portfolio.panel import to_panel


def borrower_behaviour_features(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    spans: Sequence[int] = (3, 6),
) -> DataFrame:
    """Compute rolling features for every borrower-month in `months`, whether or not it is labelled.

    `spans` gives the window lengths in calendar months. Each window ends with the row's own month and includes
    snapshots before `months` if they exist in `folder`, a built mart or deliveries folder.
    `loan_months` and `late_months` count the months with a loan and with a past-due loan, and `max_dpd` is the
    maximum days past due. `payment_ratio` is the amount paid divided by the amount due, if the latter is positive.
    `click_mean` is the mean monthly `click_sum`, including months without a loan.
    """
    layers = open_layers(spark, folder, months)
    lookback_start = add_months(lit(min(months, default=None)), 1 - max(spans))
    in_lookback = col("snapshot_date") >= lookback_start
    grouped_loans = to_panel(layers.silver_history(LOANS).filter(in_lookback)).groupBy(
        *ENTITY_KEY
    )
    loans_df = grouped_loans.agg(
        lit(True).alias("has_loan"),
        F.max("dpd").alias("dpd"),
        expr("sum(double(paid_amt)) FILTER (WHERE due_amt IS NOT NULL) AS paid"),
        expr("sum(double(due_amt)) FILTER (WHERE paid_amt IS NOT NULL) AS due"),
    )
    clicks_df = with_click_sum(
        layers.silver_history(CLICKSTREAM).filter(in_lookback)
    ).select(*ENTITY_KEY, "click_sum")
    # Both inputs have one row per customer and month, so window partitions stay small regardless of loan count.
    return (
        union_all([loans_df, clicks_df])
        .filter("Customer_ID IS NOT NULL")
        .select(
            *ENTITY_KEY,
            "has_loan",
            *(feature for span in spans for feature in _rolling_features(span)),
        )
        .filter(col("has_loan") & in_months(months))
        .drop("has_loan")
    )


def _rolling_features(span: int) -> list[Column]:
    month_index = year("snapshot_date") * 12 + month("snapshot_date")
    window = (
        Window.partitionBy("Customer_ID").orderBy(month_index).rangeBetween(1 - span, 0)
    )
    total_due = F.sum("due").over(window)
    features = {
        "loan_months": count("has_loan").over(window).cast("int"),
        "late_months": count_if(col("dpd") > 0).over(window).cast("int"),
        "max_dpd": F.max("dpd").over(window),
        "payment_ratio": when(total_due > 0, F.sum("paid").over(window) / total_due),
        "click_mean": avg("click_sum").over(window),
    }
    return [feature.alias(f"{name}_{span}m") for name, feature in features.items()]

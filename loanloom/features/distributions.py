"""Feature analysis: label rates, information value, correlations and drift.

`folder` is a built mart or a folder of deliveries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    try_divide,
)
from pyspark.sql.types import DoubleType, NumericType

from loanloom.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.columns import columns_of_type
from loanloom.operators.correlation import pairwise_correlations
from loanloom.operators.ranks import bucket_index, exact_cut_points, with_ranks
from loanloom.operators.reshape import unpivot_columns
from loanloom.plans.gold import click_columns
from loanloom.plans.layers import open_layers

CATEGORICAL_COLUMNS = ("label_def", "occupation", "credit_mix", "payment_behaviour")


def label_rate_by_category(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    features: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Return the row count and default rate for each categorical feature value. Null is its own category."""
    gold_df = open_layers(spark, folder, months).gold([ATTRIBUTES, FINANCIALS])
    return (
        unpivot_columns(
            gold_df, features, keep=["label"], label="feature", value="category"
        )
        .groupBy("feature", "category")
        .agg(
            count("*").alias("row_count"),
            expr("count_if(label IN (0, 1)) AS labelled_rows"),
            expr("count_if(label = 1) AS positives"),
        )
        .withColumn("positive_rate", try_divide("positives", "labelled_rows"))
    )


def label_rate_by_decile(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Return the default rate per exact decile of each numeric feature. Ties share a decile; nulls form decile 0."""
    gold_df = open_layers(spark, folder, months).gold().filter("label IN (0, 1)")
    value_counts_df = (
        unpivot_columns(
            gold_df,
            columns_of_type(gold_df, DoubleType),
            keep=["label"],
            label="feature",
        )
        .groupBy("feature", "value")
        .agg(
            count("*").alias("row_count"),
            count("value").alias("filled"),
            F.sum("label").alias("positives"),
        )
    )
    decile = expr("if(value IS NULL, 0, 1 + int(10 * rows_below DIV group_rows))")
    return (
        with_ranks(value_counts_df, "feature", weight="filled")
        .groupBy("feature", decile.alias("decile"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("positives").alias("positives"),
            (F.sum("positives") / F.sum("row_count")).alias("positive_rate"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def information_value(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Compute the information value (IV) of each numeric feature over its deciles, for scorecard feature selection.

    By convention an IV below 0.02 is not predictive and one above 0.3 is strong. Each decile's label counts
    are smoothed by adding 0.5, so a single-class decile doesn't make the IV infinite.
    """
    feature_window = Window.partitionBy("feature")
    bads = expr("positives + 0.5D")
    goods = expr("row_count - positives + 0.5D")
    return (
        label_rate_by_decile(spark, folder, months)
        .withColumns(
            {
                "bad_share": bads / F.sum(bads).over(feature_window),
                "good_share": goods / F.sum(goods).over(feature_window),
            }
        )
        .groupBy("feature")
        .agg(
            count("*").alias("bins"),
            expr("sum(if(decile = 0, row_count, 0)) / sum(row_count) AS null_share"),
            expr(
                "sum((bad_share - good_share) * ln(bad_share / good_share)) AS information_value"
            ),
        )
    )


def feature_correlations(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Compute pairwise correlations between the numeric feature store columns, including the label."""
    gold_df = open_layers(spark, folder, months).gold()
    return pairwise_correlations(gold_df, columns_of_type(gold_df, NumericType))


def feature_drift(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS, bins: int = 10
) -> DataFrame:
    """Compute each clickstream feature's monthly population stability index (PSI) against the first month.

    The bins are the first month's exact quantiles, plus one for nulls. Bin counts are smoothed by adding 0.5,
    so an empty bin doesn't make the PSI infinite.
    """
    clicks_df = open_layers(spark, folder, months).silver(CLICKSTREAM)
    values_df = unpivot_columns(
        clicks_df, click_columns(clicks_df), keep=["snapshot_date"], label="feature"
    )
    is_baseline = col("snapshot_date") == min(months)
    baseline_df = unpivot_columns(
        clicks_df.filter(is_baseline), click_columns(clicks_df), label="feature"
    )

    share_exprs = (
        f"(count_if(bin = {index}) + 0.5D) / (count(*) + {bins + 1} * 0.5D)"
        for index in range(bins + 1)
    )
    # Broadcast the cut points, which have only one row per feature.
    histograms_df = (
        values_df.join(
            broadcast(exact_cut_points(baseline_df, "feature", bins)), "feature"
        )
        .withColumn("bin", coalesce(bucket_index(bins), lit(bins)))
        .groupBy("feature", "snapshot_date")
        .agg(
            count("*").alias("row_count"),
            expr(f"array({', '.join(share_exprs)}) AS shares"),
        )
    )
    feature_window = Window.partitionBy("feature").orderBy("snapshot_date")
    return (
        histograms_df.withColumn("baseline", first("shares").over(feature_window))
        .filter(~is_baseline)
        .withColumn(
            "terms", expr("zip_with(shares, baseline, (p, q) -> (p - q) * ln(p / q))")
        )
        .selectExpr(
            "feature",
            "snapshot_date",
            "row_count",
            "reduce(terms, 0D, (sum, term) -> sum + term) AS psi",
        )
    )

"""Evaluation metrics for binary classification scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from loanloom.operators.ranks import with_ranks


def evaluate_scores(
    scores_df: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute discrimination and calibration metrics for `score` per group, on rows where `label_col` is 0 or 1.

    Returns `judged_rows`, `positive_rate`, `mean_score`, `auc`, `log_loss` and `brier`. ROC AUC is exact,
    with ties counted as half, and is computed without sorting an entire group in a single task.
    """
    score_stats_df = (
        scores_df.withColumn("outcome", col(label_col))
        .filter("outcome IN (0, 1)")
        .groupBy(struct(lit(0), *by).alias("judged"), col("score").alias("value"))
        .agg(
            count("*").alias("rows"),
            expr("double(sum(outcome)) AS positives"),
            expr("double(sum(1 - outcome)) AS negatives"),
            F.sum("score").alias("scores"),
            expr(
                "sum(-ln(greatest(if(outcome = 1, score, 1 - score), 1e-15))) AS losses"
            ),
            expr("sum(pow(score - outcome, 2)) AS squared_errors"),
        )
    )
    return (
        with_ranks(score_stats_df, "judged", weight="negatives")
        .withColumn("negatives_beaten", expr("rows_below + negatives / 2"))
        .groupBy(*(col("judged")[name].alias(name) for name in by))
        .agg(
            expr("coalesce(sum(rows), 0) AS judged_rows"),
            expr("sum(positives) / sum(rows) AS positive_rate"),
            expr("sum(scores) / sum(rows) AS mean_score"),
            expr(
                "try_divide(sum(positives * negatives_beaten), sum(positives) * sum(negatives)) AS auc"
            ),
            expr("sum(losses) / sum(rows) AS log_loss"),
            expr("sum(squared_errors) / sum(rows) AS brier"),
        )
    )

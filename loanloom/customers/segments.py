"""Behavioural segmentation of clickstream data using k-means."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from loanloom.feeds import CLICKSTREAM, ENTITY_KEY
from loanloom.functions.fragments import quoted
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.kmeans import fit_clusters
from loanloom.operators.ranks import bucket_index, exact_cut_points
from loanloom.plans.gold import click_columns, with_click_sum
from loanloom.plans.layers import open_layers


def clickstream_segments(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS, segments: int = 6
) -> DataFrame:
    """Assign a segment to each customer-month with complete clickstream data in a mart or deliveries folder."""
    layers = open_layers(spark, folder, months)
    clicks_df = layers.silver(CLICKSTREAM)
    complete_df = clicks_df.selectExpr(
        *ENTITY_KEY, *map(quoted, click_columns(clicks_df))
    ).dropna()
    return segment_activity(layers.reusable(complete_df), segments)


def segment_activity(clicks_df: DataFrame, segments: int = 6) -> DataFrame:
    """Return each row's key, `segment` and Euclidean `distance` to the segment centroid, using unscaled features.

    K-means is initialized from quantile buckets of total activity, so within-cluster variance is no higher than
    that of the buckets.
    """
    columns = click_columns(clicks_df)
    initial_centroids = _initial_centroids(clicks_df, columns, segments)
    if not initial_centroids.size:
        return clicks_df.selectExpr(*ENTITY_KEY, "0 AS segment", "0D AS distance")
    model = fit_clusters(clicks_df, columns, initial_centroids, segments)
    return model.assign(clicks_df, keep=ENTITY_KEY).withColumnRenamed(
        "cluster", "segment"
    )


def _initial_centroids(
    clicks_df: DataFrame, columns: Sequence[str], num_buckets: int
) -> np.ndarray:
    activity_df = with_click_sum(clicks_df).selectExpr(
        "*", "'click_sum' AS feature", "click_sum AS value"
    )
    # The cut points are a single row, so they are safe to broadcast.
    joined_df = activity_df.join(
        broadcast(exact_cut_points(activity_df, "feature", num_buckets)), "feature"
    )
    means = expr(f"array({', '.join(f'avg({quoted(name)})' for name in columns)})")
    return np.array(
        [
            centroid
            for _, centroid in sorted(
                joined_df.groupBy(bucket_index(num_buckets)).agg(means).collect()
            )
        ]
    )

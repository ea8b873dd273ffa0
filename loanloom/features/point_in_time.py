"""A point-in-time variant of the feature store that forward-fills features across missing snapshots."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.feeds import CLICKSTREAM, ENTITY_KEY, FEATURE_FEEDS, Feed
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.joins import join_as_of
from loanloom.plans.gold import (
    LABEL_FIELDS,
    validate_no_column_collisions,
    with_click_sum,
    with_income_per_click,
)
from loanloom.plans.layers import open_layers


def point_in_time_features(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """As-of join each label to its customer's latest features on or before the label date.

    Gold joins only on the label's own month, so a missing snapshot leaves that month's labels without
    features. Here `clickstream_date`, `attributes_date` and `financials_date` record the snapshot used per feed.
    `months` filters only the labels: features can come from any earlier snapshot in `folder`, which is a built
    mart or a folder of deliveries.
    """
    layers = open_layers(spark, folder, months)

    def load_history(feed: Feed) -> DataFrame:
        df = layers.silver_history(feed)
        df = with_click_sum(df) if feed.name == CLICKSTREAM.name else df
        return df.selectExpr("*", f"snapshot_date AS {feed.name}_date")

    labels_df = layers.gold(feeds=()).select(*ENTITY_KEY, *LABEL_FIELDS)
    history_dfs = list(layers.per_feed(load_history, FEATURE_FEEDS).values())
    validate_no_column_collisions([labels_df, *history_dfs])
    return with_income_per_click(join_as_of(labels_df, history_dfs))

"""Join coverage between labels and feature tables. `folder` is a built mart or deliveries folder."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr

from loanloom.feeds import ENTITY_KEY, FEATURE_FEEDS
from loanloom.functions.text import clean
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.reshape import union_with_source
from loanloom.plans.layers import open_layers


def feature_coverage(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Count customers per month for each combination of presence in the labels and the three feature tables."""
    layers = open_layers(spark, folder, months)
    tables = {"has_label": layers.gold(feeds=())}
    tables |= {
        f"has_{feed.name}": df
        for feed, df in layers.per_feed(layers.silver_keys, FEATURE_FEEDS).items()
    }
    monthly_total = F.sum("customers").over(Window.partitionBy("snapshot_date"))
    return (
        union_with_source(
            {flag: df.select(*ENTITY_KEY) for flag, df in tables.items()}, "flag"
        )
        .filter("Customer_ID IS NOT NULL")
        .groupBy(*ENTITY_KEY)
        .agg(*(bool_or(col("flag") == flag).alias(flag) for flag in tables))
        .groupBy("snapshot_date", *tables)
        .agg(count("*").alias("customers"))
        .withColumn("share", col("customers") / monthly_total)
    )


def unmatched_labels(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Return labels with no match in a feature table, with the reason and the customer's latest prior feature date.

    The reason is `no_id` if the ID is null after cleaning, `dirty_id` if the cleaned ID would have
    matched, `other_month` if the table contains it on another date, and otherwise `unknown_customer`.
    """
    layers = open_layers(spark, folder, months)
    tables = [feed.silver_table for feed in FEATURE_FEEDS]
    keys_df = union_with_source(
        dict(
            zip(
                tables,
                layers.per_feed(layers.silver_keys, FEATURE_FEEDS).values(),
                strict=True,
            )
        )
    )
    # One row per customer, with an array of at most len(months) dates for each table.
    dates_df = keys_df.groupBy("Customer_ID").agg(
        *(
            expr(
                f"collect_set(snapshot_date) FILTER (WHERE table_name = '{name}') AS {name}"
            )
            for name in tables
        )
    )
    labels_df = layers.gold(feeds=()).select(
        *ENTITY_KEY, clean("Customer_ID").alias("cleaned_id")
    )
    stack_args = ", ".join(
        f"'{name}', as_sent.{name}, cleaned.{name}" for name in tables
    )
    return (
        labels_df.join(dates_df.alias("as_sent"), "Customer_ID", "left")
        .join(
            dates_df.withColumnRenamed("Customer_ID", "cleaned_id").alias("cleaned"),
            "cleaned_id",
            "left",
        )
        .selectExpr(
            *labels_df.columns,
            f"stack({len(tables)}, {stack_args}) AS (table_name, matched_dates, known_dates)",
        )
        .filter("array_contains(matched_dates, snapshot_date) IS NOT TRUE")
        .selectExpr(
            *ENTITY_KEY,
            "table_name",
            """CASE WHEN cleaned_id IS NULL THEN 'no_id'
                    WHEN array_contains(known_dates, snapshot_date) THEN 'dirty_id'
                    WHEN size(known_dates) > 0 THEN 'other_month'
                    ELSE 'unknown_customer'
               END AS reason""",
            "array_max(filter(known_dates, known -> known < snapshot_date)) AS last_feature_date",
        )
    )

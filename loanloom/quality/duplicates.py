"""Reports on duplicate keys, duplicate rows and values lost in deduplication.

`folder` is a built mart or a raw input directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, count, expr

from loanloom.feeds import ENTITY_KEY, FEATURE_FEEDS
from loanloom.functions.fragments import literal, quoted
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.dedup import KEY_HASH, with_key_hash
from loanloom.operators.joins import hottest, salted_left_join
from loanloom.operators.profiling import count_duplicate_keys
from loanloom.operators.reshape import union_with_source
from loanloom.plans.layers import open_layers
from loanloom.plans.silver import clean_features
from loanloom.runtime import materialize


def duplicate_key_count(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Count duplicate keys per bronze table, as total rows minus distinct customer-month keys."""
    tables = open_layers(spark, folder, months).bronze_tables()
    return union_with_source(
        {name: count_duplicate_keys(df) for name, df in tables.items()}
    )


def duplicate_key_profile(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Report duplicate keys, exact duplicate rows and the maximum rows per key for each bronze table and month."""
    tables = open_layers(spark, folder, months).bronze_tables()
    return (
        union_with_source(
            {
                name: _count_row_versions(df).select(*ENTITY_KEY, "_copies")
                for name, df in tables.items()
            }
        )
        .groupBy("table_name", *ENTITY_KEY)
        .agg(F.sum("_copies").alias("key_rows"), count("*").alias("versions"))
        .groupBy("table_name", "snapshot_date")
        .agg(
            F.sum("key_rows").alias("row_count"),
            expr("sum(key_rows - 1) AS duplicate_keys"),
            expr("sum(key_rows - versions) AS duplicate_rows"),
            F.max("key_rows").alias("largest_key_rows"),
        )
    )


def conflicting_duplicates(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Find feature keys whose rows still conflict after cleaning, meaning that deduplication discards values."""
    layers = open_layers(spark, folder, months)
    conflicts = layers.per_feed(
        lambda feed: find_conflicts(clean_features(layers.bronze(feed), feed)),
        FEATURE_FEEDS,
    )
    return union_with_source({feed.silver_table: df for feed, df in conflicts.items()})


def find_conflicts(df: DataFrame, keys: Sequence[str] = ENTITY_KEY) -> DataFrame:
    """Return keys with two or more distinct rows, with their `row_count`, `versions` and `differing_columns`.

    A column differs if its minimum and maximum differ, or if it has both null and non-null values. This
    check uses constant aggregation state per key, regardless of the number of versions.
    """

    def build_conflict_sql(name: str) -> str:
        column = quoted(name)
        condition = f"min({column}) != max({column}) OR count({column}) BETWEEN 1 AND count(*) - 1"
        return f"if({condition}, {literal(name)}, NULL)"

    conflicts_sql = ", ".join(
        build_conflict_sql(name) for name in df.columns if name not in keys
    )
    return (
        _count_row_versions(_filter_duplicate_keys(df, keys))
        .groupBy(*keys)
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("versions"),
            expr(f"array({conflicts_sql}) AS differing_columns"),
        )
        .filter("versions > 1")
        .withColumn("differing_columns", array_compact("differing_columns"))
    )


def _filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the few rows whose key hash occurs more than once. Finding these hashes scans only the key columns."""
    hashed_df = with_key_hash(df, keys)
    duplicate_keys_df = materialize(
        hashed_df.groupBy(KEY_HASH).count().filter("count > 1")
    )
    flags_df = duplicate_keys_df.selectExpr(KEY_HASH, "true AS _repeated")
    flagged_df = salted_left_join(
        hashed_df,
        flags_df,
        [KEY_HASH],
        hottest(duplicate_keys_df, KEY_HASH),
        spread_by="*",
    )
    return flagged_df.filter("_repeated").drop(KEY_HASH, "_repeated")


def _count_row_versions(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("_copies"))

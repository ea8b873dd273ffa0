"""Gold layer: the feature store, with one row per labelled customer and month."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from loanloom.feeds import (
    CLICK_PREFIX,
    CLICKSTREAM,
    ENTITY_KEY,
    FEATURE_FEEDS,
    GOLD_TABLE,
    LABEL_STORE,
    Feed,
)
from loanloom.functions.fragments import quoted
from loanloom.months import (
    DEFAULT_MONTHS,
    Months,
    rebalance_by_month,
    build_month_calendar,
    in_months,
)
from loanloom.operators.columns import cast_columns, columns_matching, rename_keys
from loanloom.operators.dedup import KEY_HASH, deduplicate_by_key, with_key_hash
from loanloom.operators.reshape import union_with_source
from loanloom.plans.accounting import JobReport, count_rows
from loanloom.sources.mart import Mart

LABEL_FIELDS = ("label", "label_def")

_JOIN_KEY = [KEY_HASH, *ENTITY_KEY]


def conform_labels(
    labels_df: DataFrame, keep: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Rename and cast the key columns and select them with the `keep` columns. Label ids are not cleaned."""
    typed_df = cast_columns(
        rename_keys(labels_df), {"Customer_ID": "string", "snapshot_date": "date"}
    )
    return typed_df.select(*ENTITY_KEY, *keep)


def filter_labels_by_month(
    labels_df: DataFrame, months: Months, keep: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Return the conformed labels whose snapshot date is in `months`, including duplicates."""
    return conform_labels(labels_df, keep).filter(in_months(months))


def build_label_spine(
    labels_df: DataFrame, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Deduplicate the labels in `months` by key, keeping the smallest `label`, then the smallest `label_def`.

    The result retains its key hash column for `join_features`.
    """
    return deduplicate_by_key(
        filter_labels_by_month(labels_df, months), ENTITY_KEY, keep_hash=True
    )


def click_columns(df: DataFrame) -> list[str]:
    """Return the clickstream feature column names in schema order."""
    return [name for name in df.columns if name.startswith(CLICK_PREFIX)]


def with_click_sum(df: DataFrame) -> DataFrame:
    """Add `click_sum`, the sum of the clickstream features, if any exist. It is null if any feature is null."""
    sum_expr = " + ".join(map(quoted, click_columns(df)))
    return (
        df.withColumn("click_sum", expr(f"cast({sum_expr} AS double)"))
        if sum_expr
        else df
    )


def with_income_per_click(df: DataFrame) -> DataFrame:
    """Add `income_per_click` if both input columns exist. It is null where `click_sum` is 0."""
    income_columns = columns_matching(df, "(?i:annual_income)")
    df = cast_columns(df, dict.fromkeys(income_columns, "double"))
    if income_columns and "click_sum" in df.columns:
        return df.withColumn(
            "income_per_click", expr("try_divide(annual_income, click_sum)")
        )
    return df


def validate_no_column_collisions(dfs: Iterable[DataFrame]) -> None:
    """Raise if two DataFrames share a non-key column name, since Parquet cannot store duplicate columns."""
    name_counts = Counter(
        name.lower() for df in dfs for name in df.columns if name not in _JOIN_KEY
    )
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(
            f"More than one table has the columns {', '.join(duplicates)}; rename them first."
        )


def join_features(spine_df: DataFrame, feature_dfs: Sequence[DataFrame]) -> DataFrame:
    """Left join each feature table to the spine on customer id and snapshot date. Null ids never match.

    Every input has one row per key, so there is no key skew and the joins share one partitioning.
    """
    validate_no_column_collisions([spine_df, *feature_dfs])
    hashed_dfs = (with_key_hash(df, ENTITY_KEY) for df in (spine_df, *feature_dfs))
    return reduce(lambda acc, df: acc.join(df, _JOIN_KEY, "left"), hashed_dfs).drop(
        KEY_HASH
    )


def attach_features(
    spine_df: DataFrame, silver_dfs: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Join the given silver tables to `spine_df` and add the derived features."""
    feature_dfs = [
        with_click_sum(df) if feed.name == CLICKSTREAM.name else df
        for feed, df in silver_dfs.items()
    ]
    return with_income_per_click(join_features(spine_df, feature_dfs))


def build_gold(
    labels_df: DataFrame, mart: Mart, months: Months = DEFAULT_MONTHS
) -> JobReport:
    """Rebuild the `months` partitions of the feature store from the stored silver tables.

    Months without labels are skipped and their existing partitions are left unchanged.
    """
    silver_dfs = {
        feed: mart.table(feed.silver_table).read(months) for feed in FEATURE_FEEDS
    }
    gold_df = attach_features(build_label_spine(labels_df, months), silver_dfs)
    rows_saved, months_built = mart.table(GOLD_TABLE).overwrite(
        rebalance_by_month(gold_df)
    )
    months_skipped = tuple(month for month in months if month not in months_built)
    mart.table(GOLD_TABLE).mark_skipped(months_skipped)

    input_dfs = {feed.silver_table: df for feed, df in silver_dfs.items()}
    input_dfs[LABEL_STORE] = filter_labels_by_month(labels_df, months)
    counts_df = (
        union_with_source({name: df.select() for name, df in input_dfs.items()})
        .groupBy("table_name")
        .count()
    )
    rows_loaded = dict.fromkeys(input_dfs, 0) | dict(counts_df.collect())
    return JobReport(
        table=GOLD_TABLE,
        rows_loaded=rows_loaded,
        rows_saved=rows_saved,
        columns_saved=len(gold_df.columns),
        months_built=tuple(month for month in months if month in months_built),
        months_skipped=months_skipped,
        duplicates_removed=rows_loaded[LABEL_STORE] - rows_saved,
    ).logged()


def month_status() -> Column:
    """Return a month's gold `status` column: 'built' if `label_rows` is positive, otherwise 'skipped'."""
    return expr("if(label_rows > 0, 'built', 'skipped') AS status")


def count_labels_by_month(
    labels_df: DataFrame, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Return the gold `status` and `label_rows` count for each of `months`."""
    filtered_df = filter_labels_by_month(labels_df, months)
    counts_df = count_rows(
        build_month_calendar(labels_df.sparkSession, months),
        {"label_rows": filtered_df},
    )
    return counts_df.select("snapshot_date", month_status(), "label_rows")


def backfill_gold(
    labels_df: DataFrame, mart: Mart, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Build only the gold layer and return each month's status and input and output row counts."""
    report = build_gold(labels_df, mart, months)
    clickstream, attributes, financials = (
        mart.table(feed.silver_table).read(months) for feed in FEATURE_FEEDS
    )
    input_dfs = {
        "label_rows": filter_labels_by_month(labels_df, months),
        "clickstream_rows": clickstream,
        "attribute_rows": attributes,
        "financial_rows": financials,
    }
    output_dfs = {"rows_saved": mart.table(GOLD_TABLE).read(report.months_built)}
    return count_rows(
        build_month_calendar(mart.spark, months), input_dfs | output_dfs
    ).select(
        "snapshot_date",
        month_status(),
        *input_dfs,
        expr("label_rows - rows_saved AS duplicates_removed"),
        "rows_saved",
    )

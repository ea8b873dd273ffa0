"""Incrementally refresh a mart's monthly partitions after late-arriving or withdrawn deliveries."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, lit, sort_array

from loanloom.feeds import ENTITY_KEY, FEEDS, GOLD_TABLE, LABEL_STORE, LOANS, Feed
from loanloom.functions.fragments import quoted
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.reshape import union_with_source
from loanloom.plans.accounting import JobReport
from loanloom.plans.backfill import build_layers
from loanloom.plans.bronze import ingest_feed, to_bronze
from loanloom.plans.gold import build_gold, filter_labels_by_month
from loanloom.plans.silver import refine_feed
from loanloom.runtime import materialize, run_concurrently
from loanloom.sources.inputs import Deliveries, Inputs
from loanloom.sources.mart import Mart

TRACKED_COLUMNS = ("label", "click_sum", "income_per_click")


def rerun_snapshot(
    inputs: Inputs, mart: Mart, snapshot: date, feeds: Sequence[Feed] = FEEDS
) -> list[JobReport]:
    """Overwrite one month's partition in bronze, silver and gold. Files in other partitions are untouched."""
    return build_layers(inputs, mart, [snapshot], feeds)


def reload_feed(
    inputs: Inputs, feed: Feed, mart: Mart, months: Months
) -> list[JobReport]:
    """Overwrite one feed's `months` partitions in bronze and silver, clearing any that no longer have rows."""
    return [ingest_feed(inputs, feed, mart, months), refine_feed(feed, mart, months)]


def find_affected_months(
    new_inputs: Inputs, months: Months = DEFAULT_MONTHS, feeds: Sequence[Feed] = FEEDS
) -> Mapping[str, Months]:
    """Map each source table with new rows in `months` to the sorted snapshot dates of those rows."""
    source_dfs = {
        feed.source_table: to_bronze(new_inputs.feed(feed), feed, months)
        for feed in feeds
    }
    source_dfs[LABEL_STORE] = filter_labels_by_month(new_inputs.labels(), months)
    dates_df = union_with_source(
        {name: df.select("snapshot_date") for name, df in source_dfs.items()}
    )
    return dict(
        dates_df.groupBy("table_name")
        .agg(sort_array(collect_set("snapshot_date")))
        .collect()
    )


def refresh(
    deliveries: Deliveries,
    mart: Mart,
    since: datetime,
    months: Months = DEFAULT_MONTHS,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Load deliveries received at or after `since` and return the inserted or updated feature store rows.

    Each feed is rebuilt only for the months affected by its own new rows, and gold only for months
    with new features or labels.
    """
    affected = find_affected_months(deliveries.received_since(since), months, feeds)
    stale_feeds = [feed for feed in feeds if feed.source_table in affected]
    gold_months = sorted(
        {
            month
            for name, dates in affected.items()
            if name != LOANS.source_table
            for month in dates
        }
    )

    gold_table = mart.table(GOLD_TABLE)
    before_df = materialize(gold_table.read(gold_months, missing_ok=True))
    run_concurrently(
        mart.spark,
        lambda feed: reload_feed(deliveries, feed, mart, affected[feed.source_table]),
        stale_feeds,
    )
    if gold_months:
        build_gold(deliveries.labels(), mart, gold_months)
    return diff_features(before_df, gold_table.read(gold_months))


def diff_features(
    old_df: DataFrame,
    new_df: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Return keys in `new_df` that are new or differ in any column, with old and new `tracked_columns` values."""

    def build_null_safe_equality(columns: Sequence[str]) -> str:
        conditions = (
            (
                f"old.{quoted(name)} <=> new.{quoted(name)}"
                if name in old_df.columns
                else f"new.{quoted(name)} IS NULL"
            )
            for name in columns
        )
        return " AND ".join(conditions)

    return (
        new_df.alias("new")
        .join(
            old_df.withColumn("_known", lit(True)).alias("old"),
            expr(build_null_safe_equality(ENTITY_KEY)),
            "left",
        )
        .filter(f"_known IS NULL OR NOT ({build_null_safe_equality(new_df.columns)})")
        .selectExpr(
            *(f"new.{key}" for key in ENTITY_KEY),
            "if(_known, 'updated', 'inserted') AS change_kind",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in tracked_columns
                for side in ("old", "new")
            ),
        )
    )

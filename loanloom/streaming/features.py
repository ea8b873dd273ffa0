"""Streaming upserts into tables with one row per customer and month.

As in the batch jobs, deduplication picks a row by its values rather than its arrival order, so replaying a
micro-batch after a failure is idempotent. Each micro-batch rewrites the monthly partitions it affects, so use
trigger intervals of hours rather than seconds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom.feeds import CLICKSTREAM, ENTITY_KEY, FEATURE_FEEDS, GOLD_TABLE, Feed
from loanloom.functions.fragments import quoted
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.dedup import deduplicate_by_key, to_sortable_struct
from loanloom.operators.reshape import union_all
from loanloom.plans.bronze import to_bronze
from loanloom.plans.gold import (
    filter_labels_by_month,
    validate_no_column_collisions,
    with_click_sum,
    with_income_per_click,
)
from loanloom.plans.silver import clean_features
from loanloom.sources.inputs import Inputs
from loanloom.sources.mart import Mart
from loanloom.streaming.runner import DeliveryStreams, use_large_state_settings


def start_silver_features(
    streams: DeliveryStreams,
    mart: Mart,
    months: Months = DEFAULT_MONTHS,
    feed: Feed = CLICKSTREAM,
) -> list[StreamingQuery]:
    """Upsert a feature feed into its silver table. The query keeps no state outside the table."""
    table = mart.table(feed.silver_table)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(
            batch_df, ENTITY_KEY, resolve=lambda df: deduplicate_by_key(df, ENTITY_KEY)
        )

    return [
        streams.start(
            _read_clean_features(streams, feed, months).writeStream.foreachBatch(
                upsert_batch
            ),
            mart,
            feed.silver_table,
        )
    ]


def start_feature_store(
    streams: DeliveryStreams,
    mart: Mart,
    months: Months = DEFAULT_MONTHS,
    feeds: Sequence[Feed] = FEATURE_FEEDS,
) -> list[StreamingQuery]:
    """Update the gold table as labels and features arrive on separate streams, in any order."""
    table = mart.table(GOLD_TABLE)
    writer = current_features(streams, months, feeds).writeStream.outputMode("update")
    with use_large_state_settings(mart.spark):
        return [
            streams.start(
                writer.foreachBatch(lambda df, _: table.upsert(df, ENTITY_KEY)),
                mart,
                GOLD_TABLE,
            )
        ]


def current_features(
    inputs: Inputs,
    months: Months = DEFAULT_MONTHS,
    feeds: Sequence[Feed] = FEATURE_FEEDS,
) -> DataFrame:
    """Build the feature store with one aggregation, since stream-stream joins don't support update mode.

    For each key, the state holds the top-ranked row so far from each of the four inputs. Features that
    arrive before their label are buffered in state, and the key is emitted once it has a label.
    """
    sources = {"labels": filter_labels_by_month(inputs.labels(), months)}
    # Drop null IDs: groupBy would treat them as equal, but null join keys must never match.
    sources |= {
        feed.name: _read_clean_features(inputs, feed, months).filter(
            "Customer_ID IS NOT NULL"
        )
        for feed in feeds
    }
    validate_no_column_collisions(sources.values())
    columns = {
        source: [name for name in df.columns if name not in ENTITY_KEY]
        for source, df in sources.items()
    }

    struct_dfs = (
        df.select(*ENTITY_KEY, to_sortable_struct(columns[source]).alias(f"_{source}"))
        for source, df in sources.items()
    )
    agg_df = (
        union_all(struct_dfs)
        .groupBy(*ENTITY_KEY)
        .agg(*(F.min(f"_{source}").alias(f"_{source}") for source in sources))
    )
    df = agg_df.filter("_labels IS NOT NULL")
    for source in sources:
        df = df.selectExpr(
            "*", *(f"_{source}.{quoted(name)}" for name in columns[source])
        ).drop(f"_{source}")
        if source == CLICKSTREAM.name:
            df = with_click_sum(df)
    return with_income_per_click(df)


def _read_clean_features(inputs: Inputs, feed: Feed, months: Months) -> DataFrame:
    return clean_features(to_bronze(inputs.feed(feed), feed, months), feed)

"""Common interface for reports to read the mart's tables, whether stored or derived from raw inputs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from loanloom.feeds import ENTITY_KEY, FEATURE_FEEDS, FEEDS, GOLD_TABLE, LOANS, Feed
from loanloom.functions.fragments import quoted
from loanloom.months import DEFAULT_MONTHS, Months, in_months_through
from loanloom.operators.columns import columns_of_type
from loanloom.operators.dedup import KEY_HASH, deduplicate_by_key
from loanloom.plans.bronze import to_bronze_filtered, to_bronze
from loanloom.plans.gold import (
    attach_features,
    build_label_spine,
    filter_labels_by_month,
)
from loanloom.plans.silver import (
    clean_features,
    to_silver,
    to_silver_features,
    to_silver_loans,
)
from loanloom.runtime import materialize, run_concurrently
from loanloom.sources.inputs import Deliveries, Inputs
from loanloom.sources.mart import Mart


class Layers(ABC):
    """Read access to the bronze, silver and gold tables for a set of months."""

    def __init__(self, spark: SparkSession, months: Months):
        self.spark = spark
        self.months = months

    @abstractmethod
    def bronze(self, feed: Feed) -> DataFrame:
        """Return the feed's raw snapshots."""

    @abstractmethod
    def silver(self, feed: Feed) -> DataFrame:
        """Return the feed's typed snapshots."""

    @abstractmethod
    def silver_history(self, feed: Feed) -> DataFrame:
        """Return the feed's full history of typed snapshots, up to and including the last requested month."""

    @abstractmethod
    def silver_keys(self, feed: Feed) -> DataFrame:
        """Read only the key columns of a silver feature table. The result may contain duplicates."""

    @abstractmethod
    def features(self, feeds: Sequence[Feed] = FEATURE_FEEDS) -> dict[Feed, DataFrame]:
        """Return the silver feature tables to pass to `attach_features`."""

    @abstractmethod
    def gold(self, feeds: Sequence[Feed] = FEATURE_FEEDS) -> DataFrame:
        """Return the feature store with at least the labels and the columns from `feeds`."""

    @abstractmethod
    def reusable(self, df: DataFrame) -> DataFrame:
        """Make a projection of one of these tables cheap to read repeatedly, materializing it if needed."""

    def per_feed(
        self, plan_fn: Callable[[Feed], DataFrame], feeds: Sequence[Feed] = FEEDS
    ) -> dict[Feed, DataFrame]:
        """Call `plan_fn` for each feed concurrently, since planning involves listing files and reading a schema."""
        return dict(
            zip(feeds, run_concurrently(self.spark, plan_fn, feeds), strict=True)
        )

    def bronze_tables(self, feeds: Sequence[Feed] = FEEDS) -> dict[str, DataFrame]:
        return {
            feed.bronze_table: df
            for feed, df in self.per_feed(self.bronze, feeds).items()
        }

    def silver_tables(self, feeds: Sequence[Feed] = FEEDS) -> dict[str, DataFrame]:
        return {
            feed.silver_table: df
            for feed, df in self.per_feed(self.silver, feeds).items()
        }

    def refined_tables(self) -> dict[str, DataFrame]:
        """Return the silver and gold tables, keyed by name."""
        return self.silver_tables() | {GOLD_TABLE: self.gold()}

    def tables(self) -> dict[str, DataFrame]:
        """Return all nine tables, keyed by name."""
        return self.bronze_tables() | self.silver_tables() | {GOLD_TABLE: self.gold()}

    def row_dates(self) -> dict[str, DataFrame]:
        """Select `snapshot_date` from all nine tables for row counting. Only key columns are read."""
        return {name: df.select("snapshot_date") for name, df in self.tables().items()}

    def leading_numbers(self, max_columns: int | None) -> dict[str, DataFrame]:
        """Return `refined_tables`. Callers may use only the first `max_columns` numeric columns (all if None)."""
        return self.refined_tables()


class StoredLayers(Layers):
    """Layers read from the stored tables of a built mart."""

    def __init__(self, mart: Mart, months: Months = DEFAULT_MONTHS):
        super().__init__(mart.spark, months)
        self.mart = mart

    def bronze(self, feed: Feed) -> DataFrame:
        return self.mart.table(feed.bronze_table).read(self.months)

    def silver(self, feed: Feed) -> DataFrame:
        return self.mart.table(feed.silver_table).read(self.months)

    def silver_history(self, feed: Feed) -> DataFrame:
        table = self.mart.table(feed.silver_table)
        last_month = max(self.months, default=date.min)
        earlier_months = (
            month
            for month in map(date.fromisoformat, table.partitions())
            if month < last_month
        )
        return table.read([*earlier_months, *self.months])

    def silver_keys(self, feed: Feed) -> DataFrame:
        return self.silver(feed).select(*ENTITY_KEY)

    def features(self, feeds: Sequence[Feed] = FEATURE_FEEDS) -> dict[Feed, DataFrame]:
        return self.per_feed(self.silver, feeds)

    def gold(self, feeds: Sequence[Feed] = FEATURE_FEEDS) -> DataFrame:
        return self.mart.table(GOLD_TABLE).read(self.months)

    def reusable(self, df: DataFrame) -> DataFrame:
        return df


class DerivedLayers(Layers):
    """Layers derived lazily from the raw inputs. Spark computes only what a report uses."""

    def __init__(self, inputs: Inputs, months: Months = DEFAULT_MONTHS):
        super().__init__(inputs.spark, months)
        self.inputs = inputs
        self._bronze: dict[Feed, DataFrame] = {}
        self._features: dict[Feed, DataFrame] = {}

    def bronze(self, feed: Feed) -> DataFrame:
        if feed not in self._bronze:
            self._bronze[feed] = to_bronze(self.inputs.feed(feed), feed, self.months)
        return self._bronze[feed]

    def silver(self, feed: Feed) -> DataFrame:
        if feed.name == LOANS.name:
            return to_silver_loans(self.bronze(feed))
        return self._hashed_features(feed).drop(KEY_HASH)

    def silver_history(self, feed: Feed) -> DataFrame:
        return to_silver(
            to_bronze_filtered(
                self.inputs.feed(feed), feed, in_months_through(self.months)
            ),
            feed,
        )

    def silver_keys(self, feed: Feed) -> DataFrame:
        return clean_features(self.bronze(feed).select(*ENTITY_KEY), feed)

    def features(self, feeds: Sequence[Feed] = FEATURE_FEEDS) -> dict[Feed, DataFrame]:
        return self.per_feed(self._hashed_features, feeds)

    def gold(self, feeds: Sequence[Feed] = FEATURE_FEEDS) -> DataFrame:
        return attach_features(
            build_label_spine(self.inputs.labels(), self.months), self.features(feeds)
        )

    def reusable(self, df: DataFrame) -> DataFrame:
        return materialize(df)

    def refined_tables(self) -> dict[str, DataFrame]:
        # The feature tables are used directly and again in gold, so materialize them to avoid cleaning twice.
        self._features = self.per_feed(
            lambda feed: materialize(self._hashed_features(feed)), FEATURE_FEEDS
        )
        return super().refined_tables()

    def row_dates(self) -> dict[str, DataFrame]:
        tables = self.bronze_tables() | {LOANS.silver_table: self.bronze(LOANS)}
        tables |= {
            feed.silver_table: self.silver_keys(feed).distinct()
            for feed in FEATURE_FEEDS
        }
        tables[GOLD_TABLE] = filter_labels_by_month(
            self.inputs.labels(), self.months, keep=()
        ).distinct()
        return {name: df.select("snapshot_date") for name, df in tables.items()}

    def leading_numbers(self, max_columns: int | None) -> dict[str, DataFrame]:
        def build_numeric_features(feed: Feed) -> DataFrame:
            cleaned_df = clean_features(self.bronze(feed), feed)
            numeric_columns = columns_of_type(cleaned_df, NumericType)[:max_columns]
            # Sort only through the last selected column; later tie-breakers cannot change the selected values.
            sort_columns = cleaned_df.columns[
                : max(map(cleaned_df.columns.index, numeric_columns), default=0) + 1
            ]
            deduplicated_df = deduplicate_by_key(
                cleaned_df, ENTITY_KEY, order_by=sort_columns
            )
            return materialize(
                deduplicated_df.select(*ENTITY_KEY, *map(quoted, numeric_columns))
            )

        features = self.per_feed(build_numeric_features, FEATURE_FEEDS)
        silver = {
            feed.silver_table: df
            for feed, df in {LOANS: self.silver(LOANS), **features}.items()
        }
        return silver | {
            GOLD_TABLE: attach_features(
                build_label_spine(self.inputs.labels(), self.months), features
            )
        }

    def _hashed_features(self, feed: Feed) -> DataFrame:
        if feed not in self._features:
            self._features[feed] = to_silver_features(
                self.bronze(feed), feed, keep_hash=True
            )
        return self._features[feed]


def open_layers(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> Layers:
    """Return the layers for `folder`, which is either a built mart or a delivery folder."""
    mart = Mart(spark, folder)
    return (
        StoredLayers(mart, months)
        if mart.exists()
        else DerivedLayers(Deliveries(spark, folder), months)
    )

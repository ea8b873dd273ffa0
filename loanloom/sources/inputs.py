"""Readers for feeds and labels in the two supported formats: CSV files, or a folder of Parquet deliveries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loanloom.feeds import DECLARED_COLUMNS, ENTITY_KEY, LABEL_STORE, Feed
from loanloom.operators.columns import rename_keys, standardize_key_names
from loanloom.sources.csv_files import CsvFiles

# Spark's error class for a folder with no top-level data files.
NO_FILES_ERROR_CLASS = "UNABLE_TO_INFER_SCHEMA"


class Inputs(Protocol):
    """Source data for a build. Its string form must identify the source, so a restarted run can verify its inputs."""

    spark: SparkSession

    def feed(self, feed: Feed) -> DataFrame:
        """Return the raw feed with its original headers and values."""

    def labels(self) -> DataFrame:
        """Return the raw rows of the label store."""


@dataclass(frozen=True)
class CsvFeeds:
    """Reads feeds from CSV files with a header row, and labels from Parquet.

    Attributes:
        locations: File, folder or glob for each feed name.
        label_store: File, folder or glob of the labels, or a folder of monthly datasets. Required only for gold.
        infer_types: Infer column types at the cost of an extra pass, instead of using the declared
            schema. Key columns are always strings, which preserves leading zeros in IDs.
        multi_line: Names of the feeds whose fields may contain line breaks. Defaults to those declared multi-line.
            Each of their files is read by one task, while all other files are splittable.
        escape: The character that escapes a quote inside a quoted field.
        keep_malformed: Pad or truncate records with the wrong number of fields and log a count, instead of failing.
    """

    spark: SparkSession = field(repr=False)
    locations: Mapping[str, str]
    label_store: str | None = None
    infer_types: bool = False
    multi_line: Sequence[str] | None = None
    escape: str = '"'
    keep_malformed: bool = False

    def feed(self, feed: Feed) -> DataFrame:
        """Read a feed, matching types by column name, not position. Undeclared or uncastable columns stay strings.

        The read fails on mismatched headers, and on malformed records unless `keep_malformed` is set.
        """
        multi_line = (
            feed.multi_line if self.multi_line is None else feed.name in self.multi_line
        )
        files = CsvFiles(
            self.spark,
            self.locations[feed.name],
            multi_line,
            self.escape,
            self.keep_malformed,
        )
        return files.read(
            self._column_types(files.column_types(self.infer_types), feed)
            or feed.columns
        )

    def labels(self) -> DataFrame:
        if self.label_store is None:
            raise ValueError("The gold layer needs a label store.")
        try:
            return self.spark.read.parquet(self.label_store)
        except AnalysisException as error:
            if error.getCondition() != NO_FILES_ERROR_CLASS:
                raise
            return self.spark.read.parquet(self.label_store, recursiveFileLookup=True)

    def _column_types(
        self, file_types: Mapping[str, str], feed: Feed
    ) -> dict[str, str]:
        if not self.infer_types:
            declared_types = {
                name.lower(): column_type for name, column_type in feed.columns.items()
            }
            return {
                name: declared_types.get(name.lower(), "string") for name in file_types
            }
        return {
            name: "string" if standard in ENTITY_KEY else file_types[name]
            for name, standard in zip(
                file_types,
                standardize_key_names(list(file_types), feed.id_headers),
                strict=True,
            )
        }


@dataclass(frozen=True)
class Deliveries:
    """A folder with one `<source table>.parquet` dataset per input, where each row has a `received_at` timestamp."""

    spark: SparkSession = field(repr=False)
    folder: str
    since: datetime | None = None
    before: datetime | None = None

    def received_before(self, timestamp: datetime) -> "Deliveries":
        """Return a copy restricted to rows received strictly before `timestamp`."""
        return replace(self, before=timestamp)

    def received_since(self, timestamp: datetime) -> "Deliveries":
        """Return a copy restricted to rows received at or after `timestamp`."""
        return replace(self, since=timestamp)

    def table(
        self, name: str, declared_types: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read one input, including its `received_at` column. Only streaming reads use `declared_types`."""
        df = self._read(
            f"{self.folder}/{name}.parquet",
            declared_types or DECLARED_COLUMNS.get(name, {}),
        )
        if self.since:
            df = df.filter(f"received_at >= TIMESTAMP_NTZ '{self.since.isoformat()}'")
        if self.before:
            df = df.filter(f"received_at < TIMESTAMP_NTZ '{self.before.isoformat()}'")
        return df

    def stamped(self, feed: Feed) -> DataFrame:
        """Read a feed with `received_at` and standardized key column names. Values are unchanged."""
        return rename_keys(self.table(feed.source_table, feed.columns), feed.id_headers)

    def feed(self, feed: Feed) -> DataFrame:
        return self.table(feed.source_table, feed.columns).drop("received_at")

    def labels(self) -> DataFrame:
        return self.table(LABEL_STORE).drop("received_at")

    def _read(self, path: str, declared_types: Mapping[str, str]) -> DataFrame:
        return self.spark.read.parquet(path)

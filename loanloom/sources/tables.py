"""Partitioned Parquet tables with per-partition overwrites, and keyed tables for small incremental upserts."""

import json
import posixpath
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, expr, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loanloom.functions.fragments import quoted
from loanloom.operators.dedup import deduplicate_by_key
from loanloom.operators.reshape import union_all, union_with_type_widening
from loanloom.runtime import run_concurrently
from loanloom.sources.files import Folder

Partition = date | int | str
Resolver = Callable[[DataFrame], DataFrame]

_SCHEMA_FILE = "_schema.json"
_EVOLVED_FILE = "_schema_evolved"
_SKIPPED_FOLDER = "_skipped"
# Marks a table that receives upserts. Contains the staging folder's name while a partition swap is in progress.
_UPSERT_FILE = "_upsert"
_COMPACTED_FILE = "_compacted"
_STREAM_LOG = "_spark_metadata"


class NotBuiltError(LookupError):
    """Raised when reading a table or partition that no job has finished writing."""


class PartitionedTable:
    """A Parquet dataset with one folder per partition, partitioned by snapshot date by default.

    Writes use Spark's dynamic partition overwrite, which commits a partition only after every task
    has succeeded, so a failed job leaves existing data unchanged. A schema sidecar file preserves
    the column order and makes an empty table readable.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_column: str = "snapshot_date"
    ):
        self.spark = spark
        self.path = path
        self.partition_column = partition_column
        self._folder = Folder(spark, path)

    def read(
        self, partitions: Sequence[Partition], missing_ok: bool = False
    ) -> DataFrame:
        """Read the given partitions without listing the files of any others.

        A partition that was neither written nor skipped raises `NotBuiltError` unless `missing_ok` is set, so a job
        can't mistake "not built yet" for "empty" and clear its own output. Tables written by a stream or by upserts
        treat such a partition as empty. A column whose type differs between partitions is widened.
        """
        if self._folder.read_text(_UPSERT_FILE):
            raise NotBuiltError(
                f"{self.path} is halfway through an upsert, which its next write completes."
            )
        schema = self._schema()
        if self._folder.holds(_STREAM_LOG):
            # Spark uses the file sink's metadata log to exclude uncommitted files only when reading the table root.
            df = self.spark.read.schema(schema).parquet(self.path)
            df = df.filter(col(self.partition_column).isin(list(partitions)))
        else:
            df = self._read_folders(partitions, missing_ok, schema)
        positions = {name: position for position, name in enumerate(schema.names)}
        ordered_columns = sorted(
            df.columns, key=lambda name: positions.get(name, len(positions))
        )
        return df.selectExpr(*map(quoted, ordered_columns))

    def partitions(self) -> list[str]:
        """Return the values of all existing partitions as strings."""
        prefix = self._folder_name("")
        return sorted(
            name.removeprefix(prefix)
            for name in self._folder.names()
            if name.startswith(prefix)
        )

    def replace(self, df: DataFrame, partitions: Sequence[Partition]) -> int:
        """Replace the given partitions with `df`, truncating those for which it has no rows.

        Every row of `df` must belong to one of these partitions. Returns the number of rows written.
        """
        row_count, written_partitions = self.overwrite(df)
        self._empty(
            [
                partition
                for partition in partitions
                if partition not in written_partitions
            ]
        )
        return row_count

    def overwrite(self, df: DataFrame) -> tuple[int, set[Partition]]:
        """Overwrite only the partitions present in `df`. Returns the row count and the partitions written."""
        self._prepare_write()
        self._announce_schema(df)
        stats = Observation()
        observed = df.observe(
            stats,
            count("*").alias("rows"),
            collect_set(self.partition_column).alias("written"),
        )
        writer = observed.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=self.partition_column)
        self._record_schema(df)
        return stats.get["rows"], set(stats.get["written"])

    def mark_skipped(self, partitions: Iterable[Partition]) -> None:
        """Record that a completed job had no data for these partitions. Reads return their existing rows, if any."""
        for partition in partitions:
            self._folder.write_text(f"{_SKIPPED_FOLDER}/{partition}", "")

    def upsert(
        self, df: DataFrame, keys: Sequence[str], resolve: Resolver | None = None
    ) -> None:
        """Upsert `df` by key, writing each affected partition once.

        A key must determine its partition. Without `resolve`, `df` must have one row per key, which
        replaces the existing row. Otherwise `resolve` reduces each key's existing and incoming rows to one.

        The merged partitions are staged, then their files are renamed into place. If the application
        crashes during the swap, the next write completes it.
        """
        self._prepare_write()
        with self._folder.staging_subfolder("_staged") as staging:
            df = resolve(df) if resolve else df
            df.write.parquet(f"{staging}/arriving")
            incoming_df = self.spark.read.schema(df.schema).parquet(
                f"{staging}/arriving"
            )
            affected = [
                row[0]
                for row in incoming_df.select(self.partition_column)
                .distinct()
                .collect()
            ]
            existing = self._stored_among(affected)
            merged_df = (
                _merge_by_key(self.read(existing), incoming_df, keys, resolve)
                if existing
                else incoming_df
            )
            rebalanced_df = merged_df.hint("rebalance", self.partition_column)
            rebalanced_df.write.parquet(
                f"{staging}/merged", partitionBy=self.partition_column
            )
            self._announce_schema(merged_df)
            self._record_schema(merged_df)
            self._folder.write_text(_UPSERT_FILE, posixpath.basename(staging))
            self._swap_in(posixpath.basename(staging))

    def appender(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends `stream_df` exactly once. The table then rejects batch writes."""
        if self._folder.holds(_SCHEMA_FILE) and not self._folder.holds(_STREAM_LOG):
            raise ValueError(
                f"{self.path} was written in batch; a stream's log would hide those rows."
            )
        # Mark the table as stream-owned now, so it isn't mistaken for a batch table if the query fails to start.
        self._folder.write_text(f"{_STREAM_LOG}/_claimed", "")
        self._record_schema(stream_df)
        return (
            stream_df.writeStream.format("parquet")
            .partitionBy(self.partition_column)
            .option("path", self.path)
        )

    def _read_folders(
        self, partitions: Sequence[Partition], missing_ok: bool, schema: StructType
    ) -> DataFrame:
        existing = self._stored_among(partitions)
        absent = (
            str(partition) for partition in partitions if partition not in existing
        )
        missing = [
            partition
            for partition in absent
            if not self._folder.holds(f"{_SKIPPED_FOLDER}/{partition}")
        ]
        if missing and not missing_ok and not self._folder.holds(_UPSERT_FILE):
            raise NotBuiltError(
                f"{self.path} has not been built for {', '.join(missing)}."
            )
        paths = [
            f"{self.path}/{self._folder_name(partition)}" for partition in existing
        ]
        if paths and self._folder.holds(_EVOLVED_FILE):
            return union_with_type_widening(
                run_concurrently(
                    self.spark, lambda path: self._reader().parquet(path), paths
                )
            )
        return self._reader().schema(schema).parquet(*paths)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("basePath", self.path)

    def _stored_among(self, partitions: Sequence[Partition]) -> list[Partition]:
        return [
            value
            for value in dict.fromkeys(partitions)
            if self._folder.holds(self._folder_name(value))
        ]

    def _folder_name(self, partition: Partition) -> str:
        return f"{self.partition_column}={partition}"

    def _schema(self) -> StructType:
        schema_json = self._folder.read_text(_SCHEMA_FILE)
        if not schema_json:
            raise NotBuiltError(f"{self.path} has not been built.")
        return StructType.fromJson(json.loads(schema_json))

    def _announce_schema(self, df: DataFrame) -> None:
        if self._folder.read_text(_SCHEMA_FILE) not in (
            "",
            df.schema.toNullable().json(),
        ):
            # Partition schemas may now differ, so readers must infer them from the Parquet files.
            self._folder.write_text(_EVOLVED_FILE, "")

    def _record_schema(self, df: DataFrame) -> None:
        if (schema_json := df.schema.toNullable().json()) != self._folder.read_text(
            _SCHEMA_FILE
        ):
            self._folder.write_text(_SCHEMA_FILE, schema_json)

    def _prepare_write(self) -> None:
        if self._folder.holds(_STREAM_LOG):
            raise ValueError(
                f"{self.path} belongs to a stream, whose log a batch write would invalidate."
            )
        if pending_staging := self._folder.read_text(_UPSERT_FILE):
            self._swap_in(pending_staging)

    def _empty(self, partitions: Sequence[Partition]) -> None:
        def truncate_partition(partition: Partition) -> None:
            empty_df = (
                self.spark.read.schema(self._schema())
                .parquet()
                .drop(self.partition_column)
            )
            empty_df.write.parquet(
                f"{self.path}/{self._folder_name(partition)}", mode="overwrite"
            )

        run_concurrently(self.spark, truncate_partition, partitions)

    def _swap_in(self, staging: str) -> None:
        """Replace partitions with their staged versions. Every step is safe to retry after a crash."""
        staged = PartitionedTable(
            self.spark, f"{self.path}/{staging}/merged", self.partition_column
        ).partitions()
        if not self._folder.holds(f"{staging}/emptied"):
            self._empty(self._stored_among(staged))
            self._folder.write_text(f"{staging}/emptied", "")
        for folder in map(self._folder_name, staged):
            source = f"{staging}/merged/{folder}"
            if not self._folder.holds(folder):
                self._folder.move(source, folder)
            for file in Folder(self.spark, f"{self.path}/{source}").names():
                self._folder.move(f"{source}/{file}", f"{folder}/{file}")
        self._folder.write_text(_UPSERT_FILE, "")


class KeyedTable:
    """A merge-on-read table with one row per key, for data that isn't partitioned by month.

    An upsert only appends a new batch, so its cost scales with the batch size rather than the table size. Reads
    deduplicate by key with `resolve`, which must tolerate duplicate rows; by default the row from the latest batch
    is kept. Batches are compacted into one when their count reaches `max_batches`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        resolve: Resolver | None = None,
        max_batches: int = 32,
    ):
        self._key = key
        self._resolve = resolve
        self._max_batches = max_batches
        self._table = PartitionedTable(spark, path, "change_batch")
        self._folder = Folder(spark, path)

    def read(self) -> DataFrame:
        versions_df = self._table.read(self._batches())
        if self._resolve:
            return self._resolve(versions_df.drop("change_batch"))
        latest_first_df = versions_df.withColumn("change_batch", -col("change_batch"))
        return deduplicate_by_key(latest_first_df, [self._key], ["change_batch"]).drop(
            "change_batch"
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, which must have one row per key unless the table has a `resolve` function."""
        self._table.overwrite(
            self._as_next_batch(self._resolve(df) if self._resolve else df)
        )
        if len(self._batches()) >= self._max_batches:
            self.compact()

    def compact(self) -> None:
        """Rewrite the current rows as one batch and truncate the others. An interruption doesn't affect results."""
        batches = self._batches()
        self._table.replace(self._as_next_batch(self.read()), batches)
        self._folder.write_text(_COMPACTED_FILE, str(max(batches, default=-1)))

    def _batches(self) -> list[int]:
        last_compacted = int(self._folder.read_text(_COMPACTED_FILE) or -1)
        return [
            batch
            for batch in map(int, self._table.partitions())
            if batch > last_compacted
        ]

    def _as_next_batch(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "change_batch", lit(max(map(int, self._table.partitions()), default=-1) + 1)
        )


def _merge_by_key(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    resolve: Resolver | None,
) -> DataFrame:
    # Spark knows the size of the staged keys, so it can broadcast a small set and avoid shuffling the existing rows.
    incoming_keys = incoming.select(*keys).alias("arriving")
    join_condition = expr(
        " AND ".join(f"stored.{quoted(key)} <=> arriving.{quoted(key)}" for key in keys)
    )
    existing = existing.alias("stored")
    if resolve:
        incoming = resolve(
            union_all(
                [existing.join(incoming_keys, join_condition, "left_semi"), incoming]
            )
        )
    return union_all(
        [existing.join(incoming_keys, join_condition, "left_anti"), incoming]
    )

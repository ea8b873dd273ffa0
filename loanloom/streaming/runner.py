"""Read deliveries as streams, and start and await the queries that consume them.

These streams use no watermarks, because late-arriving rows must always be applied to their month. State is
bounded instead by the number of keys in the requested months, or by the number of delivery dates.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanloom.operators.columns import schema_ddl
from loanloom.runtime import PARTITIONS_SETTING, get_state_partition_count
from loanloom.sources.inputs import NO_FILES_ERROR_CLASS, Deliveries
from loanloom.sources.mart import Mart

# Per-customer or per-loan state outgrows the executor heap, so use RocksDB with changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SMALL_STATE_PARTITIONS = 4


@dataclass(frozen=True)
class DeliveryStreams(Deliveries):
    """Reads deliveries as file streams. Each input is a folder that receives new files.

    A stream's schema is the columns its `Feed` declares, plus any others found by a batch read at startup.

    Attributes:
        files_per_batch: Maximum number of files per input in a micro-batch. Defaults to all new files.
        every: Trigger interval, such as "6 hours". By default the streams process all available data
            and then stop, which suits a scheduled job.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def start(self, writer: DataStreamWriter, mart: Mart, name: str) -> StreamingQuery:
        """Start a streaming query, resuming from the checkpoint for `name` in `mart` if one exists."""
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        return writer.start(
            queryName=f"{name} in {mart.root}",
            checkpointLocation=mart.stream_progress(name),
        )

    def _read(self, path: str, declared_types: Mapping[str, str]) -> DataFrame:
        columns = {**declared_types, "received_at": "timestamp_ntz"}
        known_columns = {name.lower() for name in columns}
        columns |= {
            name: dtype
            for name, dtype in self._delivered_columns(path)
            if name.lower() not in known_columns
        }
        reader = self.spark.readStream.schema(schema_ddl(columns))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(path)

    def _delivered_columns(self, path: str) -> list[tuple[str, str]]:
        try:
            return self.spark.read.parquet(path).dtypes
        except AnalysisException as error:
            if error.getCondition() != NO_FILES_ERROR_CLASS:
                raise
            return []


def use_large_state_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for queries started in this block, unless the session is configured otherwise."""
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in LARGE_STATE_SETTINGS.items()
    }
    return _override_settings(
        spark, settings | {PARTITIONS_SETTING: str(get_state_partition_count(spark))}
    )


def use_small_state_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Use few state partitions for queries started in this block, since each is checkpointed every micro-batch."""
    return _override_settings(spark, {PARTITIONS_SETTING: str(SMALL_STATE_PARTITIONS)})


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries have terminated. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    # A query copies the session's settings when it starts, so they can be restored immediately afterwards.
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

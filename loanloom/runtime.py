"""Spark session utilities for shared storage, lineage truncation and concurrent job submission."""

from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8

# Performance settings. They don't affect results.
TUNING_SETTINGS = {
    # Share generated code across an application's jobs and streams, and enlarge the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors: the checkpoint directory if set, or a warehouse subfolder."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get(WAREHOUSE_SETTING).rstrip('/')}/loanloom-shared"
    ).rstrip("/")


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder in shared storage that is deleted when the Spark application ends."""
    return Folder(spark, shared_folder(spark)).scratch_subfolder(f"loanloom-{purpose}")


def create_persistent_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder in shared storage that persists after the Spark application ends."""
    return Folder(spark, shared_folder(spark)).new_subfolder(f"loanloom-{purpose}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and write it to shared storage, so the result survives executor loss.

    Unlike a checkpoint, a Parquet copy supports column pruning and gives Spark accurate size statistics.
    """
    return _materialize_to_parquet(df, create_temp_folder(df.sparkSession, "rows"))


class IterationCheckpointer:
    """Materializes each iteration of a loop, deleting the previous copy once the next has been written."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, create_temp_folder(spark, "passes"))
        self._held = ExitStack()

    def replace(self, df: DataFrame) -> DataFrame:
        previous = self._held.pop_all()
        materialized_df = _materialize_to_parquet(
            df, self._held.enter_context(self._folder.staging_subfolder("pass"))
        )
        previous.close()
        return materialized_df


def create_small_df(
    spark: SparkSession, rows: Collection[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it requires no Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state store partitions, which is fixed for the lifetime of a stream's checkpoint.

    Spark can't coalesce them like shuffle partitions, so local sessions are capped at their core count.
    """
    configured = int(spark.conf.get(PARTITIONS_SETTING))
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if _is_local(spark)
        else configured
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run `job` for each item on up to `max_workers` threads, so straggler tasks don't leave the cluster idle.

    Results are returned in the order of `items`. A failure is raised only after all jobs have finished, so
    no writes are in progress when the caller handles it.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def _materialize_to_parquet(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/data")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/data")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"

"""The storage layout of a data mart."""

from pyspark.sql import SparkSession

from loanloom.runtime import create_temp_folder
from loanloom.sources.files import Folder
from loanloom.sources.tables import KeyedTable, PartitionedTable, Resolver

LAYERS = ("bronze", "silver", "gold")


class Mart:
    """Tables under a common root. A table's name determines its path: `silver_loans` is `<root>/silver/loans`.

    If no root is given, the mart uses a temporary folder in shared storage that is deleted when the
    Spark application ends.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or create_temp_folder(spark, "mart")).rstrip("/")

    def table(
        self, name: str, partition_column: str = "snapshot_date"
    ) -> PartitionedTable:
        return PartitionedTable(self.spark, self._path(name), partition_column)

    def keyed_table(
        self, name: str, key: str, resolve: Resolver | None = None
    ) -> KeyedTable:
        """Return a table with one row per `key`."""
        return KeyedTable(self.spark, self._path(name), key, resolve)

    def exists(self) -> bool:
        """Return whether any layer exists under the root."""
        return any(map(Folder(self.spark, self.root).holds, LAYERS))

    def stream_progress(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which is inside the mart to keep it in sync with the data."""
        return f"{self.root}/progress/streams/{stream_name}"

    def run_progress(self, run_id: str) -> Folder:
        """Return the folder where a restartable backfill records its completed tables."""
        return Folder(self.spark, f"{self.root}/progress/runs/{run_id}")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name.replace('_', '/', 1)}"

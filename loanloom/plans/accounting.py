"""Row count metrics: end-of-job reports and monthly counts of the stored tables."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from loanloom.months import Months, build_month_calendar
from loanloom.operators.reshape import union_with_source, union_all

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobReport:
    """The outcome of building one table."""

    table: str
    rows_loaded: Mapping[str, int]
    rows_saved: int
    columns_saved: int
    months_built: tuple[date, ...]
    months_skipped: tuple[date, ...] = ()
    duplicates_removed: int = 0

    def __str__(self) -> str:
        loaded = ", ".join(
            f"{count} rows of {name}" for name, count in self.rows_loaded.items()
        )
        skipped = "".join(f" {month}" for month in self.months_skipped)
        return (
            f"{self.table}: loaded {loaded}; removed {self.duplicates_removed} duplicates; "
            f"saved {self.rows_saved} rows of {self.columns_saved} columns; "
            f"{len(self.months_built)} months built, {len(self.months_skipped)} skipped{skipped}"
        )

    def logged(self) -> "JobReport":
        log.info("%s", self)
        return self


class RowCounter:
    """Counts a job's input rows with an `Observation`, avoiding a separate scan.

    Run the job on `rows`, then call `total`.
    """

    def __init__(self, source: DataFrame):
        self._source, self._seen = source, Observation()
        # The low 33 bits of monotonically_increasing_id() hold the row number within a partition.
        first_row_id_sql = "if(_row_id % shiftleft(1L, 33) = 0, _row_id, NULL)"
        has_task_retries = expr(
            f"count({first_row_id_sql}) > size(collect_set({first_row_id_sql})) AS repeated"
        )
        indexed_df = source.withColumn("_row_id", monotonically_increasing_id())
        self.rows = indexed_df.observe(
            self._seen, F.count("*").alias("rows"), has_task_retries
        ).drop("_row_id")

    def total(self, rows_saved: int) -> int:
        """Return the exact row count, rescanning the source only if the observed count is unusable.

        That happens when tasks were retried after an executor was lost, or when the job wrote no rows, since
        Spark discards observed metrics along with an empty stage.
        """
        if rows_saved and not self._seen.get["repeated"]:
            return self._seen.get["rows"]
        return self._source.count()


def build_table_month_grid(
    spark: SparkSession, table_names: Iterable[str], months: Months
) -> DataFrame:
    """Return one row for each combination of `table_name` and `snapshot_date`."""
    return build_month_calendar(spark, months).select(
        explode(lit(list(table_names))).alias("table_name"), "snapshot_date"
    )


def count_rows(grid_df: DataFrame, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Add a column to `grid_df` per entry of `dfs_by_name`, with the number of rows matching each grid row, or 0.

    Every key in the counted tables must appear in the grid. If the grid has only partition columns, Spark takes
    the counts from the Parquet footers without reading any column data.
    """
    combined_df = union_with_source(
        {name: df.select(*grid_df.columns) for name, df in dfs_by_name.items()},
        "counted",
    )
    count_exprs = (count_if(col("counted") == name).alias(name) for name in dfs_by_name)
    return union_all([grid_df, combined_df]).groupBy(*grid_df.columns).agg(*count_exprs)

"""Backfill the whole mart over a range of months, using one Spark job per table regardless of the range."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from loanloom.feeds import ENTITY_KEY, FEEDS, GOLD_TABLE, Feed
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.reshape import union_with_source
from loanloom.plans.accounting import JobReport, build_table_month_grid
from loanloom.plans.bronze import ingest_feed
from loanloom.plans.gold import build_gold, count_labels_by_month
from loanloom.plans.layers import StoredLayers
from loanloom.plans.silver import refine_feed
from loanloom.quality.report import store_quality_report
from loanloom.runtime import run_concurrently
from loanloom.sources.inputs import Inputs
from loanloom.sources.mart import Mart

log = logging.getLogger(__name__)


class BackfillError(RuntimeError):
    """Raised when a table fails to build. Completed tables are kept and downstream layers are not started."""

    def __init__(self, table: str):
        super().__init__(
            f"The backfill stopped at {table}. Start it again once the cause is fixed."
        )
        self.table = table


def backfill(
    inputs: Inputs,
    mart: Mart,
    months: Months = DEFAULT_MONTHS,
    run_id: str | None = None,
) -> DataFrame:
    """Build bronze, silver and gold, write the first month's quality report and return the mart summary.

    A layer failure raises `BackfillError`; a quality report failure is only logged. See `build_layers`
    for `run_id`.
    """
    build_layers(inputs, mart, months, run_id=run_id)
    try:
        store_quality_report(mart, min(months))
    except Exception:
        log.exception(
            "The mart is built, but its quality report could not be produced."
        )
    return summarize_mart(mart, inputs.labels(), months)


def build_layers(
    inputs: Inputs,
    mart: Mart,
    months: Months = DEFAULT_MONTHS,
    feeds: Sequence[Feed] = FEEDS,
    run_id: str | None = None,
) -> list[JobReport]:
    """Overwrite the `months` partitions in the bronze and silver tables of `feeds`, then in gold.

    Every job overwrites whole partitions, so a failed run is safe to retry. A retry with the same
    `run_id`, inputs and months skips completed tables and returns reports only for the remaining ones.
    """
    layers: list[Mapping[str, Callable[[], JobReport]]] = [
        {
            feed.bronze_table: partial(ingest_feed, inputs, feed, mart, months)
            for feed in feeds
        },
        {feed.silver_table: partial(refine_feed, feed, mart, months) for feed in feeds},
        {GOLD_TABLE: lambda: build_gold(inputs.labels(), mart, months)},
    ]
    runner = _JobRunner(inputs, mart, months, run_id)
    reports = []
    for jobs in layers:
        pending = [
            (table, job)
            for table, job in jobs.items()
            if not runner.has_finished(table)
        ]
        if skipped := [table for table in jobs if table not in dict(pending)]:
            log.info(
                "Skipping %s, which run %s has already built.",
                ", ".join(skipped),
                run_id,
            )
        reports += run_concurrently(
            mart.spark, lambda table_job: runner.build(*table_job), pending
        )
    return reports


def summarize_mart(
    mart: Mart, labels_df: DataFrame, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Return `status`, `row_count` and distinct non-null `customers` per month for all nine tables."""
    tables = StoredLayers(mart, months).tables()
    counts_df = (
        union_with_source({name: df.select(*ENTITY_KEY) for name, df in tables.items()})
        .groupBy("table_name", "snapshot_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("Customer_ID").alias("customers"),
        )
    )
    gold_status_df = union_with_source(
        {GOLD_TABLE: count_labels_by_month(labels_df, months).drop("label_rows")}
    )
    grid_df = build_table_month_grid(mart.spark, tables, months)
    return (
        grid_df.join(gold_status_df, grid_df.columns, "left")
        .join(counts_df, grid_df.columns, "left")
        .fillna({"status": "built", "row_count": 0, "customers": 0})
    )


class _JobRunner:
    """Runs table jobs. Given a run id, it checkpoints each table only after its write has completed."""

    def __init__(self, inputs: Inputs, mart: Mart, months: Months, run_id: str | None):
        self._progress = mart.run_progress(run_id) if run_id else None
        self._scope = " ".join(map(str, [inputs, *sorted(months)]))

    def has_finished(self, table: str) -> bool:
        return bool(self._progress and self._progress.read_text(table) == self._scope)

    def build(self, table: str, job: Callable[[], JobReport]) -> JobReport:
        try:
            report = job()
        except Exception as error:
            log.error("%s could not be built: %s", table, type(error).__name__)
            raise BackfillError(table) from error
        if self._progress:
            self._progress.write_text(table, self._scope)
        return report

"""Snapshot month helpers. A snapshot contains the rows dated exactly the first day of a month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

Months = Sequence[date]


def month_starts(start: date | str, end: date | str) -> tuple[date, ...]:
    """Return the first day of every month from `start`'s month through `end`; empty if `end`'s month is earlier."""
    bounds = (
        date.fromisoformat(day) if isinstance(day, str) else day for day in (start, end)
    )
    start_index, end_index = (day.year * 12 + day.month - 1 for day in bounds)
    return tuple(
        date(index // 12, index % 12 + 1, 1)
        for index in range(start_index, end_index + 1)
    )


DEFAULT_MONTHS = month_starts("2023-01-01", "2023-12-01")


def in_months(months: Months, column: str = "snapshot_date") -> Column:
    """Return a predicate matching dates equal to one of `months`. Mid-month dates belong to no snapshot."""
    return expr(f"{column} IN ({_date_literals(months)})") if months else lit(False)


def in_months_through(months: Months) -> Column:
    """Return a predicate matching any first-of-month `snapshot_date` up to `max(months)`, with no lower bound."""
    return (
        expr(f"day(snapshot_date) = 1 AND snapshot_date <= DATE '{max(months)}'")
        if months
        else lit(False)
    )


def rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month before a write, so that tasks don't each write a small file to every month partition.

    Unlike a repartition, a rebalance splits a large month across multiple tasks according to its size.
    """
    return df.hint("rebalance", "snapshot_date")


def build_month_calendar(spark: SparkSession, months: Months) -> DataFrame:
    """Return `months` as a single-column DataFrame, for reports that must also list months without rows."""
    dates_sql = f"cast(array({_date_literals(months)}) AS array<date>)"
    return spark.sql(f"SELECT explode({dates_sql}) AS snapshot_date")


def _date_literals(months: Months) -> str:
    return ", ".join(f"DATE '{month.isoformat()}'" for month in months)

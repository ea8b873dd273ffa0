"""Helpers for building small inputs and comparing results."""

import csv
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from loanloom.feeds import BRANCH_FILES, DECLARED_COLUMNS, Feed

TABLE_COLUMNS = {
    **DECLARED_COLUMNS,
    BRANCH_FILES: {"file_id": "bigint", "feed": "string", "csv_text": "string"},
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
}


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def month(number: int) -> date:
    return date(2023, number, 1)


def deliver(folder: Path, part: str = "all", **tables: Sequence[Mapping]) -> str:
    """Write one Parquet part file to each source table in `folder`. Omitted data columns default to null."""
    for name, columns in TABLE_COLUMNS.items():
        fields = [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        schema = pa.schema([*fields, ("received_at", pa.timestamp("us"))])
        rows = [
            {"received_at": datetime(2023, 1, 2), **row} for row in tables.get(name, ())
        ]
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            folder / f"{name}.parquet" / f"{part}.parquet",
        )
    return str(folder)


def write_feed_csv(path: Path, feed: Feed, rows: Sequence[Mapping]) -> str:
    """Write a feed's rows as one CSV file with a header."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, list(feed.columns), extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def run_sql(statement: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the source tables in `folder` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = Path(folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def sql_frame(statement: str, folder: str) -> pd.DataFrame:
    columns, rows = run_sql(statement, folder)
    return pd.DataFrame(rows, columns=columns)


def assert_matches_sql(result: DataFrame, statement: str, folder: str) -> None:
    columns, rows = run_sql(statement, folder)
    assert result.columns == columns
    assert_same_rows(result, rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, allowing for floating-point error caused by summation order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(expected)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def data_files(folder: Path | str) -> dict[Path, int]:
    """Map each Parquet file under `folder` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_keys, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

"""Tests for partition overwrites, upserts and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from loanloom.runtime import IterationCheckpointer, shared_folder, create_small_df
from loanloom.sources.files import Folder
from loanloom.sources.tables import KeyedTable, NotBuiltError, PartitionedTable
from tests.support import assert_same_rows, data_files, month

QUARTER = [month(1), month(2), month(3)]
KEY = ["id", "snapshot_date"]


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    """Create a table with the row ("a", month, 1) in each monthly partition of the first quarter."""
    partitioned_table = PartitionedTable(spark, str(tmp_path / "table"))
    partitioned_table.replace(
        make_df(spark, *(("a", snapshot_date, 1) for snapshot_date in QUARTER)), QUARTER
    )
    return partitioned_table


def make_df(spark, *rows):
    return create_small_df(spark, rows, "id string, snapshot_date date, value int")


def test_replace_overwrites_only_requested_partitions(spark, table):
    january_files = data_files(f"{table.path}/snapshot_date=2023-01-01")
    assert table.replace(make_df(spark, ("b", month(2), 2)), QUARTER[1:]) == 1

    assert_same_rows(table.read(QUARTER), [("a", month(1), 1), ("b", month(2), 2)])
    assert table.read([month(3)]).isEmpty()
    assert spark.read.parquet(f"{table.path}/snapshot_date=2023-03-01").isEmpty()
    assert data_files(f"{table.path}/snapshot_date=2023-01-01") == january_files


def test_read_lists_only_requested_partition(table):
    assert {Path(file).parent.name for file in table.read([month(2)]).inputFiles()} == {
        "snapshot_date=2023-02-01"
    }


def test_read_raises_on_missing_partition_unless_missing_ok(table):
    with pytest.raises(NotBuiltError, match="2023-04-01"):
        table.read([month(3), month(4)])
    assert table.read([month(4)], missing_ok=True).columns == [
        "id",
        "snapshot_date",
        "value",
    ]


def test_failed_write_leaves_table_unchanged(spark, table):
    files_before = data_files(table.path)
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "string(id)",
        "DATE '2023-01-01' AS snapshot_date",
        "if(id = 3, raise_error('bad row'), 0) AS value",
    )
    with pytest.raises(PySparkException, match="bad row"):
        table.replace(failing_df, QUARTER)
    assert files_before.items() <= data_files(table.path).items()
    assert table.read(QUARTER).count() == 3

    new_table = PartitionedTable(spark, f"{table.path}-new")
    with pytest.raises(PySparkException, match="bad row"):
        new_table.overwrite(failing_df)
    with pytest.raises(NotBuiltError):
        new_table.read(QUARTER, missing_ok=True)


def test_read_merges_schemas_of_requested_partitions(spark, table):
    table.replace(
        make_df(spark, ("b", month(2), 2)).withColumnRenamed("value", "other"),
        [month(2)],
    )
    assert table.read([month(1)]).columns == ["id", "snapshot_date", "value"]
    assert_same_rows(
        table.read(QUARTER[:2]).select("id", "value", "other"),
        [("a", 1, None), ("b", None, 2)],
    )


def test_upsert_replaces_by_key_and_rewrites_only_affected_partitions(spark, table):
    january_files = data_files(f"{table.path}/snapshot_date=2023-01-01")
    table.upsert(make_df(spark, (None, month(2), 5)), KEY)
    table.upsert(
        make_df(spark, (None, month(2), 6), ("a", month(3), 7), ("a", month(4), 8)), KEY
    )

    result_df = table.read([*QUARTER, month(4)]).selectExpr(
        "id", "month(snapshot_date)", "value"
    )
    assert_same_rows(
        result_df, [("a", 1, 1), ("a", 2, 1), (None, 2, 6), ("a", 3, 7), ("a", 4, 8)]
    )
    assert data_files(f"{table.path}/snapshot_date=2023-01-01") == january_files
    assert not list(Path(table.path).glob("_staged*"))


@pytest.mark.parametrize("crashing_move", [0, 1])
def test_upsert_recovers_from_partition_swap_crash_without_rewriting(
    spark, table, monkeypatch, crashing_move
):
    original_move = Folder.move
    remaining_moves = iter(range(crashing_move))

    def move_or_crash(folder, *names):
        if next(remaining_moves, None) is None:
            raise OSError("crash")
        original_move(folder, *names)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Folder, "move", move_or_crash)
        table.upsert(make_df(spark, ("b", month(2), 2), ("b", month(4), 3)), KEY)
    with pytest.raises(NotBuiltError, match="halfway"):
        table.read([month(2)])

    written_files = {
        path.name for path in data_files(table.path) if path.parent.name != "arriving"
    }
    table.upsert(make_df(spark), KEY)
    recovered_df = table.read([month(2), month(4)])
    assert_same_rows(
        recovered_df, [("a", month(2), 1), ("b", month(2), 2), ("b", month(4), 3)]
    )
    assert {
        Path(row[0]).name
        for row in recovered_df.selectExpr("input_file_name()").collect()
    } <= written_files


def test_keyed_table_preserves_existing_files_until_compaction(spark, tmp_path):
    def upsert(start: int, stop: int, value: int) -> KeyedTable:
        keyed_table = KeyedTable(spark, str(tmp_path), "id", max_batches=3)
        keyed_table.upsert(
            spark.range(start, stop).selectExpr("id", f"{value} AS value")
        )
        return keyed_table

    upsert(0, 2000, 5)
    files_before = data_files(tmp_path)
    assert_same_rows(
        upsert(1900, 2100, 1).read().groupBy("value").count(), [(5, 1900), (1, 200)]
    )
    assert files_before.items() <= data_files(tmp_path).items()

    upsert(0, 100, 7)
    assert spark.read.parquet(str(tmp_path)).count() == 2100
    assert_same_rows(
        upsert(0, 10, 1).read().groupBy("value").count(), [(5, 1800), (1, 210), (7, 90)]
    )


def test_shared_folder_uses_checkpoint_dir_or_falls_back_to_warehouse():
    def make_stub_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": "hdfs:///tables", **conf},
            sparkContext=context,
        )

    assert (
        shared_folder(make_stub_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    assert shared_folder(make_stub_session({})) == "hdfs:///tables/loanloom-shared"


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    first_df = checkpointer.replace(spark.range(3))
    file, *_ = first_df.inputFiles()
    assert_same_rows(
        checkpointer.replace(first_df.selectExpr("id + 1 AS id")), [(1,), (2,), (3,)]
    )
    assert not Path(file.removeprefix("file:")).exists()

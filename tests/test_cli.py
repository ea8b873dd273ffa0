"""End-to-end CLI tests, from CSV ingestion to reports."""

import pytest

from loanloom.cli import parse_options, run
from loanloom.feeds import FEEDS, LOANS
from loanloom.plans.layers import StoredLayers
from loanloom.portfolio.stages import roll_rates
from tests.support import assert_same_rows, month, write_feed_csv

SPRING = [month(3), month(4)]


def command(spark, *args) -> None:
    run(
        spark,
        parse_options(
            [*map(str, args), "--start", "2023-03-01", "--end", "2023-04-30"]
        ),
    )


def test_backfills_each_layer_from_csv_and_runs_reports(
    spark, tmp_path, delivered, delivered_rows, mart, built, capsys
):
    files = {
        feed.name: write_feed_csv(
            tmp_path / feed.name, feed, delivered_rows[feed.source_table]
        )
        for feed in FEEDS
    }
    path_args = (f"--{name}={path}" for name, path in files.items())
    command(
        spark,
        "backfill",
        mart.root,
        "--layer=bronze",
        *path_args,
        "--multi-line",
        *files,
    )
    command(spark, "backfill", mart.root, "--layer=silver")
    command(
        spark,
        "backfill",
        mart.root,
        "--layer=gold",
        f"--labels={delivered}/label_store.parquet",
    )
    assert_same_rows(
        StoredLayers(mart, SPRING).gold(), StoredLayers(built, SPRING).gold()
    )

    command(spark, "quality", mart.root)
    assert "duplicate_keys" in capsys.readouterr().out

    command(spark, "report", "roll_rates", mart.root, "--output", tmp_path / "rates")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rates")),
        roll_rates(spark, built.root, SPRING),
    )


def test_stream_processes_available_data_and_stops(spark, delivered, mart, built):
    command(spark, "stream", "silver_loans", mart.root, "--deliveries", delivered)
    assert_same_rows(
        StoredLayers(mart).silver(LOANS), StoredLayers(built, SPRING).silver(LOANS)
    )


def test_branch_files(spark, tmp_path, mart, capsys):
    (tmp_path / "attributes").mkdir()
    (tmp_path / "attributes" / "1.csv").write_text(
        "customerId,date,age\na,3/1/2023,23_\n"
    )
    command(spark, "branch-files", mart.root, "--inbox", tmp_path)
    assert "[23.0]" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", ["backfill mart --loans x", "quality mart --start 2024-01-01"]
)
def test_rejects_incomplete_commands(arguments):
    with pytest.raises(SystemExit):
        parse_options(arguments.split())

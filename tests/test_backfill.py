"""Tests for mart backfills, restarts and incremental refreshes."""

from collections import Counter
from datetime import datetime
from types import SimpleNamespace

import pytest

from loanloom.features.labels import arrears_labels
from loanloom.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS, GOLD_TABLE, LOANS
from loanloom.plans.backfill import BackfillError, backfill, build_layers
from loanloom.plans.bronze import ingest_feed
from loanloom.plans.gold import attach_features, build_gold
from loanloom.plans.layers import StoredLayers
from loanloom.plans.refresh import refresh, rerun_snapshot
from loanloom.plans.silver import refine_feed, to_silver_features
from loanloom.quality.report import REPORT_TABLE, snapshot_quality
from loanloom.sources.inputs import Deliveries
from loanloom.sources.tables import NotBuiltError, PartitionedTable
from tests.support import assert_same_rows, data_files, deliver, month

TWO_MONTHS = [month(1), month(2)]


def assert_same_tables(mart, expected_mart, months):
    expected = StoredLayers(expected_mart, months).tables()
    for name, df in StoredLayers(mart, months).tables().items():
        assert_same_rows(df, expected[name])


def make_keyed_df(spark, *columns):
    return spark.sql(
        f"SELECT 'a' AS Customer_ID, DATE '2023-01-01' AS snapshot_date, {', '.join(columns)}"
    )


@pytest.fixture
def tiny(spark, tmp_path) -> Deliveries:
    """Provide two months of labels and duplicated attributes for one customer; the other feeds are empty."""
    input_dir = deliver(
        tmp_path / "inbox",
        label_store=[
            {"customer_id": "a", "snapshot_date": day, "label": 1} for day in TWO_MONTHS
        ],
        feature_attributes=[
            {"customer_id": "a", "snapshot_date": str(day), "age": "40"}
            for day in TWO_MONTHS * 2
        ]
        + [{"customer_id": "a", "snapshot_date": "2023-01-15"}],
    )
    return Deliveries(spark, input_dir)


def test_monthly_runs_with_rerun_match_full_backfill(spark, delivered, built, mart):
    for snapshot in (month(2), month(1), month(2)):
        rerun_snapshot(Deliveries(spark, delivered), mart, snapshot)
    assert_same_tables(mart, built, TWO_MONTHS)


def test_restart_skips_completed_tables_and_rebuilds_partial_write(
    spark, delivered, built, mart, monkeypatch
):
    original_replace = PartitionedTable.replace

    def fail_after_partial_write(table, df, months):
        if table.path.endswith("silver/clickstream"):
            original_replace(table, df.filter("month(snapshot_date) = 1"), months)
            raise OSError("storage is gone")
        return original_replace(table, df, months)

    with monkeypatch.context() as patch, pytest.raises(
        BackfillError, match="silver_clickstream"
    ):
        patch.setattr(PartitionedTable, "replace", fail_after_partial_write)
        build_layers(Deliveries(spark, delivered), mart, TWO_MONTHS, run_id="winter")
    assert not data_files(f"{mart.root}/gold")

    reports = build_layers(
        Deliveries(spark, delivered), mart, TWO_MONTHS, run_id="winter"
    )
    assert [report.table for report in reports] == ["silver_clickstream", GOLD_TABLE]
    assert_same_tables(mart, built, TWO_MONTHS)


def test_jobs_report_row_counts(tiny, mart):
    reports = {
        report.table: report
        for report in build_layers(tiny, mart, [*TWO_MONTHS, month(3)])
    }
    bronze = reports["bronze_attributes"]
    silver = reports["silver_attributes"]
    gold = reports[GOLD_TABLE]
    assert (bronze.rows_loaded, bronze.rows_saved) == ({"feature_attributes": 5}, 4)
    assert (silver.rows_loaded, silver.duplicates_removed, silver.rows_saved) == (
        {"bronze_attributes": 4},
        2,
        2,
    )
    assert (gold.rows_saved, gold.columns_saved, gold.months_skipped) == (
        2,
        45,
        (month(3),),
    )
    assert reports["silver_financials"].rows_loaded == {"bronze_financials": 0}


def test_gold_preserves_existing_partition_when_labels_are_missing(tiny, mart):
    build_layers(tiny, mart, TWO_MONTHS)
    february_files = data_files(
        f"{mart.root}/gold/feature_store/snapshot_date=2023-02-01"
    )
    report = build_gold(
        tiny.labels().filter("month(snapshot_date) = 1"), mart, TWO_MONTHS
    )
    assert (report.months_built, report.months_skipped) == ((month(1),), (month(2),))
    assert february_files and february_files.items() <= data_files(mart.root).items()


def test_gold_accepts_labels_derived_from_loans(spark, tmp_path, tiny, mart):
    base_loan = {"customer_id": "a_", "installment_num": 6, "due_amt": "100"}
    loans = [
        base_loan
        | {"loan_id": "behind", "snapshot_date": "2023-01-01", "overdue_amt": "100"},
        base_loan
        | {"loan_id": "paid up", "snapshot_date": "2023-02-01", "overdue_amt": "0"},
    ]
    deliver(tmp_path / "inbox", "loans", loan_daily=loans)
    build_layers(tiny, mart, TWO_MONTHS)
    build_gold(arrears_labels(spark, mart.root, TWO_MONTHS), mart, TWO_MONTHS)
    gold_df = (
        StoredLayers(mart, TWO_MONTHS)
        .gold()
        .select("snapshot_date", "label", "label_def", "age")
    )
    assert_same_rows(
        gold_df, [(month(1), 1, "30dpd_6mob", 40.0), (month(2), 0, "30dpd_6mob", 40.0)]
    )


def test_refresh_rewrites_only_affected_partitions(tmp_path, tiny, mart):
    build_layers(tiny, mart, TWO_MONTHS)
    files_before = data_files(mart.root)
    watermark = datetime(2023, 3, 1)
    assert refresh(tiny, mart, watermark, TWO_MONTHS).isEmpty()

    updated_row = {
        "customer_id": "a",
        "snapshot_date": "2/1/2023",
        "age": "39",
        "received_at": watermark,
    }
    deliver(tmp_path / "inbox", "later", feature_attributes=[updated_row])
    changes_df = refresh(tiny, mart, watermark, TWO_MONTHS)

    assert_same_rows(
        changes_df.select("snapshot_date", "change_kind"), [(month(2), "updated")]
    )
    rewritten = {
        "/".join(path.parts[-4:-1])
        for path in files_before.keys() - data_files(mart.root).keys()
    }
    tables = ("bronze/attributes", "silver/attributes", "gold/feature_store")
    assert rewritten == {f"{table}/snapshot_date=2023-02-01" for table in tables}


def test_bronze_coalesces_small_partitions_and_splits_skewed_ones(spark, mart):
    skewed_date_expr = "concat('2023-', if(id % 20 = 0, 1, 5), '-1') AS snapshot_date"
    loans_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "md5(string(id)) AS customer_id", skewed_date_expr
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        report = ingest_feed(
            SimpleNamespace(feed=lambda _: loans_df), LOANS, mart, [month(1), month(5)]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")

    file_counts = Counter(path.parent.name for path in data_files(mart.root))
    assert report.rows_saved == 20_000
    assert file_counts["snapshot_date=2023-01-01"] == 1
    assert file_counts["snapshot_date=2023-05-01"] >= 3


def test_shuffled_tables_write_one_file_per_small_partition(
    spread_out, delivered, mart
):
    build_layers(
        Deliveries(spread_out, delivered),
        mart,
        TWO_MONTHS,
        [CLICKSTREAM, ATTRIBUTES, FINANCIALS],
    )
    for layer, table_count in {"silver": 3, "gold": 1}.items():
        assert len(data_files(f"{mart.root}/{layer}")) == table_count * len(TWO_MONTHS)


def test_gold_reads_skipped_month_as_empty_and_raises_for_unbuilt_month(tiny, mart):
    build_layers(tiny, mart, [month(2), month(3)])
    assert StoredLayers(mart, [month(3)]).gold().isEmpty()
    with pytest.raises(NotBuiltError, match="2023-01-01"):
        StoredLayers(mart, TWO_MONTHS).gold()
    assert {row.metric for row in snapshot_quality(mart, month(1)).collect()} == {
        "unreadable"
    }


def test_completed_run_is_skipped_only_for_same_inputs(tiny, mart, caplog):
    build_layers(tiny, mart, [month(1)], run_id="daily")
    with caplog.at_level("INFO", "loanloom"):
        assert (
            build_layers(
                Deliveries(tiny.spark, tiny.folder), mart, [month(1)], run_id="daily"
            )
            == []
        )
    assert f"Skipping {GOLD_TABLE}" in caplog.text
    assert (
        len(
            build_layers(
                tiny.received_before(datetime(2024, 1, 1)),
                mart,
                [month(1)],
                run_id="daily",
            )
        )
        == 9
    )


def test_silver_raises_for_unbuilt_bronze_partition(tiny, mart):
    ingest_feed(tiny, LOANS, mart, [month(1)])
    with pytest.raises(NotBuiltError):
        refine_feed(LOANS, mart, TWO_MONTHS)


def test_backfill_stores_quality_report_for_first_month(built):
    stored_df = built.table(REPORT_TABLE).read([month(1)]).drop("snapshot_date")
    assert_same_rows(stored_df, snapshot_quality(built, month(1)))


def test_quality_report_failure_does_not_fail_backfill(tiny, mart, monkeypatch):
    monkeypatch.setattr(
        "loanloom.plans.backfill.store_quality_report", lambda *_: 1 / 0
    )
    assert backfill(tiny, mart, [month(1)]).count() == 9


def test_quality_report_tolerates_unreadable_tables(spark, delivered, mart):
    build_layers(
        Deliveries(spark, delivered),
        mart,
        [month(1)],
        [CLICKSTREAM, ATTRIBUTES, FINANCIALS],
    )
    ingest_feed(Deliveries(spark, delivered), LOANS, mart, [month(1)])
    for path in data_files(f"{mart.root}/bronze/loans"):
        # Simulate a corrupt Parquet file.
        path.write_bytes(b"not parquet")

    report = snapshot_quality(mart, month(1)).collect()
    assert {row.table_name for row in report if row.metric == "unreadable"} == {
        "bronze_loans",
        "silver_loans",
    }
    assert {row.table_name for row in report if row.metric == "row_count"} == {
        GOLD_TABLE
    }


def test_silver_accepts_key_aliases_and_arbitrary_columns(spark):
    df = spark.sql(
        "SELECT 7 AS customerId, '2023/1/15' AS Date, 'en' AS Language, '$5' AS `net.worth`"
    )
    expected = {
        "Customer_ID": "7",
        "snapshot_date": month(1).replace(day=15),
        "Language": None,
        "net.worth": "$5",
    }
    assert to_silver_features(df, ATTRIBUTES).first().asDict() == expected
    overridden_df = to_silver_features(df, ATTRIBUTES, number_columns=["net.worth"])
    assert overridden_df.first().asDict() == expected | {
        "Language": "en",
        "net.worth": 5.0,
    }


def test_derived_features_require_source_columns(spark):
    spine = make_keyed_df(spark, "1 AS label")
    income = make_keyed_df(spark, "'100' AS Annual_Income")
    df = attach_features(
        spine,
        {
            CLICKSTREAM: make_keyed_df(spark, "1D AS fe_1", "-5D AS fe_x"),
            FINANCIALS: income,
        },
    )
    assert df.first()[-3:] == (-4.0, 100.0, -25.0)
    no_clicks_df = attach_features(
        spine, {CLICKSTREAM: make_keyed_df(spark, "1D AS FE_1"), FINANCIALS: income}
    )
    assert no_clicks_df.columns[2:] == ["label", "FE_1", "Annual_Income"]


def test_rejects_column_name_collision_between_feature_tables(spark):
    feature_dfs = {
        ATTRIBUTES: make_keyed_df(spark, "1 AS score"),
        FINANCIALS: make_keyed_df(spark, "2 AS Score"),
    }
    with pytest.raises(ValueError, match="score"):
        attach_features(make_keyed_df(spark, "1 AS label"), feature_dfs)

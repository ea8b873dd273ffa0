"""Physical plan checks for performance regressions that would otherwise only show up at scale."""

import re
from datetime import datetime

import pytest

from loanloom.feeds import LOANS
from loanloom.plans.layers import open_layers
from loanloom.portfolio.borrowers import top_overdue_customers
from loanloom.portfolio.panel import loan_month_panel
from loanloom.quality.cleaning import customer_id_merges
from loanloom.quality.tables import numeric_summary, row_count_audit, table_shape
from loanloom.sources.inputs import Deliveries
from tests.support import physical_plan


@pytest.fixture
def layers(spread_out, delivered):
    return open_layers(spread_out, delivered)


def test_silver_loans_plan_has_no_shuffle_or_python_udf(layers):
    assert not re.search("Exchange|Python", physical_plan(layers.silver(LOANS)))


def test_each_date_is_parsed_once(layers):
    assert physical_plan(layers.bronze(LOANS)).count("regexp_extract") == 1


def test_feature_store_shuffles_each_input_once(layers):
    plan = physical_plan(layers.gold())
    assert plan.count("Exchange") == 4
    assert "Python" not in plan


def test_partial_deduplication_runs_before_shuffle(spark, delivered):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        physical_plan(loan_month_panel(spark, delivered)),
    )


def test_monthly_top_n_limit_is_applied_before_shuffle(spark, delivered):
    assert "row_number(), 20, Partial" in physical_plan(
        top_overdue_customers(spark, delivered)
    )


def test_customer_id_merges_scans_only_customer_id_column(spark, built):
    schemas = re.findall(
        r"ReadSchema: (\S+)", physical_plan(customer_id_merges(spark, built.root))
    )
    assert schemas == ["struct<Customer_ID:string>"] * 3


@pytest.mark.parametrize("report", [table_shape, row_count_audit])
def test_row_counts_scan_only_key_columns_without_materializing(
    spark, delivered, monkeypatch, report
):
    monkeypatch.delattr("loanloom.plans.layers.materialize")
    read_schemas = ",".join(
        re.findall(
            r"ReadSchema: struct<(\S*)>", physical_plan(report(spark, delivered))
        )
    )
    assert set(re.findall(r"(\w+):", read_schemas)) == {
        "customer_id",
        "customerid",
        "snapshot_date",
    }


def test_numeric_summary_does_not_materialize_free_text_columns(
    spark, delivered, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        "loanloom.plans.layers.materialize",
        lambda df: materialized_dfs.append(df) or df,
    )
    numeric_summary(spark, delivered)
    assert {
        name
        for df in materialized_dfs
        for name, dtype in df.dtypes
        if dtype == "string"
    } == {"Customer_ID"}
    assert not any(
        "remarks" in physical_plan(df) or len(df.columns) > 7 for df in materialized_dfs
    )


def test_received_since_filter_is_pushed_down(spark, delivered):
    recent_df = (
        Deliveries(spark, delivered).received_since(datetime(2023, 6, 1)).feed(LOANS)
    )
    assert "GreaterThanOrEqual(received_at" in physical_plan(recent_df)

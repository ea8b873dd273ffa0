"""Check each report against hand-calculated results for a small synthetic dataset."""

import math
from datetime import date, datetime

import pytest

from loanloom.catalog import LAYER_REPORTS, REPORTS
from loanloom.months import month_starts
from loanloom.plans.backfill import build_layers
from loanloom.quality.deliveries import feed_keys
from loanloom.sources.inputs import Deliveries
from loanloom.sources.mart import Mart
from loanloom.streaming.monitors import compute_daily_health
from tests.support import assert_same_rows, deliver, month

JAN, FEB, MAR, NOV, DEC = map(month, (1, 2, 3, 11, 12))
LAST_NOV = date(2022, 11, 1)
LAST_DEC = date(2022, 12, 1)
LOAN_START_DATES = {"L1": "2022-12-05", "L2": "2023-01-20", "L3": "2022-12-30"}


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_loan(
    loan_id: str, customer: str | None, day: object, installment: int, *amounts: object
) -> dict:
    keys = {
        "loan_id": loan_id,
        "customer_id": customer,
        "snapshot_date": str(day),
        "installment_num": installment,
    }
    amount_fields = zip(
        ("due_amt", "paid_amt", "overdue_amt", "balance"),
        map(str, amounts),
        strict=False,
    )
    return keys | dict(amount_fields) | {"loan_start_date": LOAN_START_DATES[loan_id]}


def make_clickstream_row(day: date, value: int) -> dict:
    measures = {f"fe_{i}": value if i <= 16 else str(value) for i in range(1, 21)}
    return {"customerid": "a", "snapshot_date": str(day), **measures}


INPUT_TABLES = {
    "loan_daily": [
        make_loan("L1", "a", JAN, 1, 100, 100, 0, 900),
        make_loan("L1", "a", FEB, 2, 100, 0, 100, 900),
        make_loan("L1", "a", FEB, 2, 100, 0, 100, 900),
        make_loan("L1", "a", MAR, 3, 100, 200, 0, 650),
        make_loan("L2", "a_", FEB, 1, 50, 50, 0, 100),
        make_loan("L3", "b", FEB, 2, 100, 0, 300, 1000),
        make_loan("L3", "b", DEC, 12, 100, 100, 100, "$500"),
        make_loan("L1", "a", "2023-02-15", 2),
        make_loan("L3", None, "31/01/2023", 1),
    ],
    "feature_clickstream": [
        make_clickstream_row(LAST_NOV, 6),
        make_clickstream_row(JAN, 1),
        make_clickstream_row(FEB, 2) | {"received_at": datetime(2023, 2, 11)},
    ],
    "feature_attributes": make_records(
        "customer_id snapshot_date occupation bureau_score age",
        ("a", "2023-01-01", "Cook", "600", "30"),
        ("a", "2023-03-01", "Pilot", "700", "31"),
        ("a_", "3/1/2023", " Pilot", "710", "31_"),
        ("b", "2022-12-01", "Clerk", "400", "50"),
        ("b", "2023-02-01", "Cook", "500", "-999"),
        ("c", "2023-02-01", None, "n/a", "32"),
        ("d", "2023-02-01", None, None, "33"),
    ),
    "feature_financials": make_records(
        "customer_id snapshot_date annual_income credit_mix",
        ("a", "2023-2-1", "$3,600", "Good"),
    ),
    "label_store": make_records(
        "customer_id snapshot_date label label_def loan_id",
        ("a", JAN, 0, "x", "L1"),
        ("a", FEB, 1, "x", "L1"),
        ("a", FEB, 0, "x", "L2"),
        ("a_", MAR, 1, "x", "L2"),
        ("b", JAN, 1, "x", "L3"),
        ("b", FEB, 1, "x", "L3"),
    ),
    "feed_files": make_records(
        "file_id feed csv_text",
        (
            1,
            "clickstream",
            'customerid,Date,fe_1,note\r\n7,2023-01-01,23_,"x, y_"\r\n8,2023-01-02\r\n"9,x\r\n',
        ),
    ),
}

# Report name -> (filter condition, expected rows). Integers are compared as floats.
EXPECTED = {
    "loan_month_panel": (
        "loan_id = 'L1' AND dpd > 0",
        [
            (
                "L1",
                "a",
                date(2022, 12, 5),
                None,
                2,
                None,
                100,
                0,
                100,
                900,
                FEB,
                2,
                1,
                JAN,
                31,
                "missed_1",
            )
        ],
    ),
    "loan_panel_gaps": ("true", [("L3", MAR, NOV, 9, 92, 30)]),
    "loan_ledger_breaks": ("true", [("L1", MAR, 0, 0, 650, 700)]),
    "arrears_spells": (
        "true",
        [
            ("L1", FEB, FEB, 1, 31, 100, "cured"),
            ("L3", FEB, FEB, 1, 92, 300, "unknown"),
            ("L3", DEC, DEC, 1, 30, 100, "open"),
        ],
    ),
    "loan_year_summary": (
        "true",
        [
            ("L1", "a", JAN, MAR, 3, 1, 31, JAN, 300, 300, 650, "current"),
            ("L2", "a", FEB, FEB, 1, 0, 0, None, 50, 50, 100, "current"),
            ("L3", "b", FEB, DEC, 2, 2, 92, LAST_NOV, 200, 100, None, "missed_1"),
        ],
    ),
    "arrears_by_stage": (
        "month(snapshot_date) IN (2, 12)",
        [
            (FEB, "current", 1, 1, 100, 0, 50, 50, 0.05, 1),
            (FEB, "missed_1", 1, 1, 900, 100, 100, 0, 0.45, 0),
            (FEB, "missed_3", 1, 1, 1000, 300, 100, 0, 0.5, 0),
            (DEC, "missed_1", 1, 1, 0, 100, 100, 100, None, 1),
        ],
    ),
    "vintage_curves": (
        "mob < 12",
        [
            (LAST_DEC, 1, 1, 0, 0, 0, 0),
            (LAST_DEC, 2, 2, 2, 2, 1, 1),
            (LAST_DEC, 3, 1, 0, 1, 0, 1),
            (JAN, 1, 1, 0, 0, 0, 0),
        ],
    ),
    "roll_rates": (
        "true",
        [
            (JAN, "current", "missed_1", 1, 900, 1),
            (FEB, "missed_1", "current", 1, 900, 1),
            (FEB, "current", "unreported", 1, 100, 1),
            (FEB, "missed_3", "unreported", 1, 1000, 1),
            (MAR, "current", "unreported", 1, 650, 1),
        ],
    ),
    "arrears_forecast": (
        "months_ahead <= 2 AND expected_loans > 0",
        [(1, "current", 1), (2, "missed_1", 1 / 3), (2, "unreported", 2 / 3)],
    ),
    "borrower_monthly_view": (
        "month(snapshot_date) = 2",
        [
            ("a", FEB, 2, 1, 31, 1000, 150, 100, None, 3600, 40, 90, 0.5),
            ("b", FEB, 1, 1, 92, 1000, 100, 300, 500, None, None, None, None),
        ],
    ),
    "top_overdue_customers": (
        "true",
        [
            (FEB, 1, "b", 1, 300, 0.75),
            (FEB, 2, "a", 1, 100, 0.25),
            (DEC, 1, "b", 1, 100, 1),
        ],
    ),
    "arrears_by_segment": (
        "true",
        [
            (JAN, "Cook", None, 1, 0, 0, 0),
            (FEB, "Cook", "Good", 2, 1, 0.5, 100),
            (FEB, "Cook", None, 1, 1, 1, 300),
            (MAR, "Pilot", "Good", 1, 0, 0, 0),
            (DEC, "Cook", None, 1, 1, 1, 100),
        ],
    ),
    "borrower_behaviour_features": (
        "true",
        [
            ("a", JAN, 1, 0, 0, 1, 70, 1, 0, 0, 1, 70),
            ("a", FEB, 2, 1, 31, 0.6, 30, 2, 1, 31, 0.6, 60),
            ("a", MAR, 3, 1, 31, 1, 30, 3, 1, 31, 1, 60),
            ("b", FEB, 1, 1, 92, 0, None, 1, 1, 92, 0, None),
            ("b", DEC, 1, 1, 30, 1, None, 1, 1, 30, 1, None),
        ],
    ),
    "csv_records": (
        "true",
        [
            (1, 1, "ok", ["7", "2023-01-01", "23_", "x, y_"]),
            (1, 2, "short", ["8", "2023-01-02", None, None]),
            (1, 3, "broken", None),
        ],
    ),
    "csv_column_types": (
        "position < 4",
        [
            (1, 1, "customerid", "int", 2),
            (1, 2, "Date", "date", 2),
            (1, 3, "fe_1", "string", 1),
        ],
    ),
    "conform_headers": (
        "position > 1",
        [
            (1, 2, "Date", "snapshot_date", "key"),
            (1, 3, "fe_1", "fe_1", "number"),
            (1, 4, "note", "note", "other"),
        ],
    ),
    "clean_any_schema": (
        "true",
        [
            (1, 1, 3, "7", JAN, "fe_1", None, 23),
            (1, 1, 4, "7", JAN, "note", "x, y", None),
        ],
    ),
    "label_counts": ("true", [(0, 2), (1, 3)]),
    "class_balance": (
        "label = 1",
        [(JAN, 1, 1, 50), (FEB, 1, 1, 50), (MAR, 1, 1, 100), (None, 1, 3, 60)],
    ),
    "conflicting_labels": ("true", [("a", FEB, 2, 1, 2, 1, 0)]),
    "label_vs_arrears": (
        "true",
        [
            ("x", 0, "current", 1, 0.5),
            ("x", 0, "missed_1", 1, 0.5),
            ("x", 1, "no_loan", 2, 2 / 3),
            ("x", 1, "missed_3", 1, 1 / 3),
        ],
    ),
    "feature_coverage": (
        "month(snapshot_date) = 2",
        [
            (FEB, True, True, False, True, 1, 0.25),
            (FEB, True, False, True, False, 1, 0.25),
            (FEB, False, False, True, False, 2, 0.5),
        ],
    ),
    "unmatched_labels": (
        "table_name = 'silver_attributes'",
        [
            ("a", FEB, "silver_attributes", "other_month", JAN),
            ("b", JAN, "silver_attributes", "other_month", None),
            ("a_", MAR, "silver_attributes", "dirty_id", JAN),
        ],
    ),
    "label_rate_by_category": (
        "feature = 'occupation'",
        [("occupation", "Cook", 2, 2, 1, 0.5), ("occupation", None, 3, 3, 2, 2 / 3)],
    ),
    "label_rate_by_decile": (
        "feature = 'age'",
        [
            ("age", 0, 3, 2, 2 / 3, None, None),
            ("age", 1, 1, 1, 1, -999, -999),
            ("age", 6, 1, 0, 0, 30, 30),
        ],
    ),
    "information_value": (
        "feature = 'age'",
        [
            (
                "age",
                3,
                0.6,
                (8 * math.log(35 / 27) + 12 * math.log(7 / 3) + 20 * math.log(27 / 7))
                / 63,
            )
        ],
    ),
    "feature_drift": ("feature = 'fe_20'", [("fe_20", FEB, 1, 2 * math.log(3) / 6.5)]),
    "attribute_history": (
        "Customer_ID = 'a'",
        [
            ("a", 1, JAN, MAR, "Cook", None, None, 1),
            ("a", 2, MAR, None, "Pilot", None, None, 1),
        ],
    ),
    "customer_profile_merge": (
        "Customer_ID < 'c'",
        [
            ("a", MAR, None, 31, "Pilot", 700, FEB, 3600, None, "Good"),
            ("b", FEB, None, -999, "Cook", 500, *[None] * 4),
        ],
    ),
    "rejected_rows": (
        "true",
        [
            (
                "loan_daily",
                "a",
                "2023-02-15",
                date(2023, 2, 15),
                "mid_month",
                datetime(2023, 1, 2),
            ),
            (
                "loan_daily",
                None,
                "31/01/2023",
                None,
                "unparsed_date",
                datetime(2023, 1, 2),
            ),
        ],
    ),
    "snapshot_calendar": (
        "source_table = 'loan_daily' AND month(snapshot_date) IN (2, 4)",
        [
            ("loan_daily", FEB, 4, 1, "present"),
            ("loan_daily", month(4), 0, 0, "missing"),
        ],
    ),
    "late_arrival_profile": (
        "source_table = 'feature_clickstream'",
        [
            ("feature_clickstream", JAN, 1, 0, 1, 1, 1),
            ("feature_clickstream", FEB, 1, 1, 10, 10, 10),
        ],
    ),
    "cleaning_loss": (
        "lost > 0",
        [
            ("bronze_loans", "balance", 7, 1, "$500"),
            ("bronze_attributes", "bureau_score", 5, 1, "n/a"),
        ],
    ),
    "customer_id_merges": ("true", [("a", ["a", "a_"], 6, 1)]),
    "numeric_outliers": ("true", [("age", "b", FEB, -999, 24, 38)]),
    "null_profile": (
        "table_name = 'silver_loans' AND null_pct < 100",
        [("silver_loans", FEB, "first_missed_date", 14, 1, 4, 25)],
    ),
    "duplicate_key_count": ("duplicate_keys > 0", [("bronze_loans", 1)]),
    "duplicate_key_profile": (
        "duplicate_keys > 0",
        [("bronze_loans", FEB, 4, 1, 1, 2)],
    ),
    "conflicting_duplicates": (
        "true",
        [("silver_attributes", "a", MAR, 2, 2, ["bureau_score"])],
    ),
}


def as_floats(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(float(value) if type(value) is int else value for value in row)
        for row in rows
    ]


@pytest.fixture(scope="module")
def story(tmp_path_factory) -> str:
    return deliver(tmp_path_factory.mktemp("story"), **INPUT_TABLES)


@pytest.fixture(scope="module")
def story_mart(spark, tmp_path_factory, story) -> str:
    mart = Mart(spark, str(tmp_path_factory.mktemp("story-mart")))
    build_layers(Deliveries(spark, story), mart, month_starts(LAST_NOV, DEC))
    return mart.root


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, story, story_mart, side_by_side, name):
    def check_report(name: str) -> None:
        report, (condition, expected) = REPORTS[name], EXPECTED[name]
        rows = (
            report(spark, story_mart if report in LAYER_REPORTS else story)
            .filter(condition)
            .collect()
        )
        assert_same_rows(as_floats(rows), as_floats(expected))

    side_by_side(check_report)


def test_feed_health(spark, story):
    default_received_date = date(2023, 1, 2)
    expected = [
        ("loan_daily", default_received_date, 9, 1, 1, 0),
        ("feature_clickstream", default_received_date, 2, 0, 0, 1),
        ("feature_clickstream", date(2023, 2, 11), 1, 0, 0, 1),
        ("feature_attributes", default_received_date, 7, 0, 0, 1),
        ("feature_financials", default_received_date, 1, 0, 0, 0),
    ]
    assert_same_rows(
        compute_daily_health(feed_keys(Deliveries(spark, story))), expected
    )


def test_point_in_time_join_uses_features_from_before_requested_months(
    spark, story, story_mart
):
    for input_dir in (story, story_mart):
        all_rows = REPORTS["point_in_time_features"](spark, input_dir).collect()
        attributes = {
            (row.Customer_ID, row.snapshot_date): (row.occupation, row.attributes_date)
            for row in all_rows
        }
        assert (attributes["b", JAN], attributes["a", FEB]) == (
            ("Clerk", LAST_DEC),
            ("Cook", JAN),
        )
        february_df = REPORTS["point_in_time_features"](spark, input_dir, [FEB])
        assert_same_rows(
            february_df, [row for row in all_rows if row.snapshot_date == FEB]
        )

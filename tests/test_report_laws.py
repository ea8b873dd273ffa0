"""Invariants within and across reports, tested on sample rows mixed with edge cases."""

import pytest
from pyspark.sql.functions import col, expr

from loanloom.catalog import REPORTS
from loanloom.customers.profiles import DEFAULT_BATCHES, customer_profile_merge
from loanloom.feeds import BRANCH_FILES, ENTITY_KEY, LOANS
from loanloom.months import DEFAULT_MONTHS
from loanloom.plans.bronze import with_feed_date
from loanloom.plans.layers import StoredLayers
from loanloom.sources.inputs import Deliveries
from tests.support import assert_same_rows, deliver, month


@pytest.fixture(scope="module")
def resent(tmp_path_factory, delivered_rows) -> str:
    """Write the same deliveries in reverse order, with a third of the rows duplicated (except branch files)."""
    input_dir = tmp_path_factory.mktemp("resent")
    deliver(
        input_dir,
        "again",
        **{
            name: rows[::3]
            for name, rows in delivered_rows.items()
            if name != BRANCH_FILES
        },
    )
    return deliver(
        input_dir, **{name: rows[::-1] for name, rows in delivered_rows.items()}
    )


@pytest.mark.parametrize(
    "name",
    [
        "loan_month_panel",
        "loan_panel_gaps",
        "loan_year_summary",
        "arrears_by_stage",
        "borrower_behaviour_features",
    ],
)
def test_report_is_unaffected_by_row_order_and_duplicates(
    spark, delivered, resent, side_by_side, name
):
    side_by_side(
        lambda name: assert_same_rows(
            REPORTS[name](spark, resent), REPORTS[name](spark, delivered)
        )
    )


@pytest.mark.parametrize(
    ("name", "counted", "panel_rows"),
    [
        ("arrears_by_stage", "loans", "true"),
        ("arrears_by_segment", "loans", "true"),
        ("loan_year_summary", "months_reported", "true"),
        ("arrears_spells", "spell_months", "overdue_amt > 0"),
        ("borrower_monthly_view", "loans", "Customer_ID IS NOT NULL"),
        ("arrears_forecast", "expected_loans / 12", "month(snapshot_date) = 12"),
    ],
)
def test_each_loan_month_is_counted_once(spark, built, name, counted, panel_rows):
    total = REPORTS[name](spark, built.root).agg(expr(f"sum({counted})")).first()[0]
    assert total == pytest.approx(
        REPORTS["loan_month_panel"](spark, built.root).where(panel_rows).count()
    )


@pytest.mark.parametrize(
    ("name", "share", "groups"),
    [
        ("roll_rates", "roll_rate", ["snapshot_date", "from_stage"]),
        ("feature_coverage", "share", ["snapshot_date"]),
    ],
)
def test_shares_sum_to_one(spark, built, name, share, groups):
    assert REPORTS[name](spark, built.root).toPandas().groupby(groups)[
        share
    ].sum().to_numpy() == pytest.approx(1)


@pytest.mark.parametrize(
    ("name", "groups"),
    [("label_vs_arrears", []), ("label_rate_by_category", ["feature"])],
)
def test_each_label_is_counted_once(spark, built, name, groups):
    totals = REPORTS[name](spark, built.root).groupBy(groups).sum("row_count").collect()
    assert {row[-1] for row in totals} == {StoredLayers(built).gold().count()}


def test_ever_delinquent_count_is_between_delinquent_and_total_counts(spark, built):
    curves_df = REPORTS["vintage_curves"](spark, built.root)
    assert curves_df.where("ever_late_loans NOT BETWEEN late_loans AND loans").isEmpty()


def test_rejected_and_accepted_counts_sum_to_source_count(
    spark, delivered, delivered_rows
):
    rejected_df = REPORTS["rejected_rows"](spark, delivered).where(
        col("source_table") == LOANS.source_table
    )
    accepted_df = with_feed_date(Deliveries(spark, delivered).feed(LOANS)).where(
        "day(snapshot_date) = 1"
    )
    assert rejected_df.count() + accepted_df.count() == len(
        delivered_rows[LOANS.source_table]
    )


def test_monthly_label_counts_sum_to_overall_counts(spark, built):
    balance_df = REPORTS["class_balance"](spark, built.root)
    monthly_totals_df = (
        balance_df.where("snapshot_date IS NOT NULL").groupBy("label").sum("row_count")
    )
    assert_same_rows(
        monthly_totals_df,
        balance_df.where("snapshot_date IS NULL").select("label", "row_count"),
    )


def test_resolved_label_conflicts_match_feature_store(spark, delivered, built):
    resolved = (
        REPORTS["conflicting_labels"](spark, delivered)
        .select(*ENTITY_KEY, "kept_label")
        .collect()
    )
    assert resolved and set(resolved) <= set(
        StoredLayers(built).gold().select(*ENTITY_KEY, "label").collect()
    )


def test_deciles_do_not_overlap(spark, built):
    deciles = (
        REPORTS["label_rate_by_decile"](spark, built.root)
        .toPandas()
        .sort_values("decile")
    )
    gaps = (deciles.min_value - deciles.groupby("feature").max_value.shift()).dropna()
    assert len(gaps) and (gaps > 0).all()


def test_behaviour_features_do_not_leak_future_data(spark, tmp_path):
    def compute_features(last_month: int) -> list:
        snapshots = {
            i: {"snapshot_date": str(month(i))} for i in range(1, last_month + 1)
        }
        loan = {
            "loan_id": "L",
            "customer_id": "a",
            "loan_start_date": "2022-12-05",
            "due_amt": "90",
        }
        loans = [
            loan | snapshot | {"paid_amt": f"{i}0", "overdue_amt": f"{i}00"}
            for i, snapshot in snapshots.items()
        ]
        clicks = [
            snapshot | {"customerid": "a", "fe_1": i}
            for i, snapshot in snapshots.items()
        ]
        zero_measures = {f"fe_{i}": 0 if i <= 16 else "0" for i in range(2, 21)}
        tables = {
            "loan_daily": loans,
            "feature_clickstream": [zero_measures | row for row in clicks],
        }
        features_df = REPORTS["borrower_behaviour_features"](
            spark, deliver(tmp_path / str(last_month), **tables)
        )
        return features_df.where(col("snapshot_date") <= month(4)).collect()

    baseline_rows = compute_features(last_month=4)
    assert len(baseline_rows) == 4
    assert_same_rows(compute_features(last_month=9), baseline_rows)


def test_profile_merge_is_order_independent_and_idempotent(spark, built):
    reordered_batches = [*reversed(DEFAULT_BATCHES), DEFAULT_BATCHES[-1]]
    single_batch_df = customer_profile_merge(spark, built.root, [DEFAULT_MONTHS])
    assert_same_rows(
        customer_profile_merge(spark, built.root, reordered_batches), single_batch_df
    )


def test_cleaning_loans_loses_no_loan_or_customer_ids(spark, delivered):
    id_filter = "table_name LIKE '%loans' AND column_name IN ('loan_id', 'Customer_ID')"
    assert [
        row.lost
        for row in REPORTS["cleaning_loss"](spark, delivered).where(id_filter).collect()
    ] == [0, 0]


def test_duplicate_row_count_does_not_exceed_duplicate_key_count(spark, delivered):
    profile = REPORTS["duplicate_key_profile"](spark, delivered).toPandas()
    assert (
        profile.duplicate_rows.any()
        and (profile.duplicate_rows <= profile.duplicate_keys).all()
    )


def test_rows_identical_after_cleaning_count_as_one_version(spark, tmp_path):
    raw = [
        ("a", "Cook", "30"),
        ("a_", " Cook ", "30_"),
        ("b", "Cook", "30"),
        ("b", "Cook_", "30"),
        ("b", "Cook", "9"),
    ]
    rows = [
        {"customer_id": cid, "snapshot_date": "2023-1-1", "occupation": job, "age": age}
        for cid, job, age in raw
    ]
    conflicts_df = REPORTS["conflicting_duplicates"](
        spark, deliver(tmp_path, feature_attributes=rows)
    )
    assert conflicts_df.drop("table_name", "snapshot_date").collect() == [
        ("b", 3, 2, ["age"])
    ]


def test_csv_type_inference_is_independent_of_record_order(spark, tmp_path):
    records = ["1,1,1,", "2,2.5,3000000000,true", "x,3,2,false"]
    files = [
        {
            "file_id": start,
            "feed": "attributes",
            "csv_text": "\n".join(["a,b,c,d", *records[start:], *records[:start]]),
        }
        for start in range(3)
    ]
    types_df = REPORTS["csv_column_types"](spark, deliver(tmp_path, feed_files=files))
    assert [
        row["count"]
        for row in types_df.groupBy("position", "inferred_type").count().collect()
    ] == [3] * 4

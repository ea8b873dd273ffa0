"""Tests that approximations and segments stay within their documented error bounds."""

import numpy as np
import pytest

from loanloom.customers.segments import clickstream_segments, segment_activity
from loanloom.quality.deliveries import approx_hot_customers
from loanloom.quality.tables import approx_amount_quantiles, approx_customer_counts
from loanloom.runtime import create_small_df
from tests.plain_sql import SqlCatalog
from tests.support import assert_same_rows, deliver, month, sample_folder, sql_frame

SQL = SqlCatalog()


def test_detects_hot_customers_among_many_rare_keys(spark, tmp_path):
    for batch in range(4):
        ids = (
            ["just hot"] * 50
            + ["warm"] * 20
            + [None] * 930
            + [f"rare {batch} {i}" for i in range(2_500)]
        )
        deliver(
            tmp_path,
            str(batch),
            label_store=[{"customer_id": key} for key in ids + ["fleet"] * 1_500],
        )
    expected = [
        ("label_store", "fleet", 6_000, 20_000),
        ("label_store", "just hot", 200, 20_000),
    ]
    assert_same_rows(approx_hot_customers(spark, str(tmp_path)), expected)


def test_segments_converge_with_inertia_no_higher_than_activity_bands(spark):
    input_dir = sample_folder("sf0.01")
    clicks_pdf = sql_frame(SQL.statement("silver_clickstream"), input_dir).dropna()
    pdf = (
        clickstream_segments(spark, input_dir)
        .toPandas()
        .merge(clicks_pdf, how="outer", validate="one_to_one")
    )
    assert len(pdf.dropna()) == len(pdf) == len(clicks_pdf)

    points = pdf.filter(like="fe_")
    centroids = points.groupby(pdf.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert pdf.distance.to_numpy() == pytest.approx(distances[pdf.index, pdf.segment])
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.98

    bands = 6 * (points.sum(axis=1).rank(method="min") - 1) // len(points)
    assert (pdf.distance**2).sum() <= (
        (points - points.groupby(bands).transform("mean")) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(("distinct", "used"), [(120, 6), (3, 3), (1, 1)])
def test_segments_split_rows_with_equal_total_activity(spark, distinct, used):
    rows = [
        (str(i), month(1), i % distinct * 0.1, i % distinct * -0.1) for i in range(360)
    ]
    clicks_df = create_small_df(
        spark, rows, "Customer_ID string, snapshot_date date, fe_1 double, fe_2 double"
    )
    assignments = {
        (int(row.Customer_ID) % distinct, row.segment)
        for row in segment_activity(clicks_df).collect()
    }
    assert len(assignments) == distinct
    assert {segment for _, segment in assignments} == set(range(used))

"""Tests for generic DataFrame operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from loanloom.customers.linking import group_customers
from loanloom.feeds import ATTRIBUTES, CLICKSTREAM
from loanloom.operators.columns import cast_columns, rename_keys
from loanloom.operators.correlation import pairwise_correlations
from loanloom.operators.dedup import deduplicate_by_key, to_sortable_struct
from loanloom.operators.joins import hottest, join_as_of, salted_left_join
from loanloom.operators.profiling import summarize_numbers
from loanloom.operators.ranks import exact_cut_points
from loanloom.runtime import create_small_df
from tests.support import assert_same_rows, month


@pytest.mark.parametrize(
    ("feed", "headers", "expected"),
    [
        (CLICKSTREAM, ["CUSTOMER__ID", "Date"], ["Customer_ID", "snapshot_date"]),
        (ATTRIBUTES, ["CUSTOMERID", "DATE"], ["CUSTOMERID", "DATE"]),
        (ATTRIBUTES, ["customerId", "CUSTOMER_ID"], ["customerId", "Customer_ID"]),
        (ATTRIBUTES, ["date", "snapshot_date"], ["date", "snapshot_date"]),
        (ATTRIBUTES, ["customer_id", "Customer_ID"], ["customer_id_1", "Customer_ID"]),
    ],
)
def test_normalizes_key_column_names(spark, feed, headers, expected):
    assert (
        rename_keys(spark.sql("SELECT 1, 2").toDF(*headers), feed.id_headers).columns
        == expected
    )


def test_cast_skips_missing_columns_and_nulls_invalid_values(any_mode):
    df = any_mode.sql("SELECT '3.7' AS a, 'x' AS b, 5000000000 AS c, 'kept' AS d")
    cast_df = cast_columns(df, {"a": "int", "b": "date", "c": "int", "absent": "int"})
    assert cast_df.first().asDict() == {"a": 3, "b": None, "c": None, "d": "kept"}


def test_both_dedup_strategies_keep_min_row_with_nulls_last(spread_out):
    choice = random.Random(1).choice
    rows = [
        (
            choice([None, *range(40)]),
            choice([None, 1, 2]),
            choice([None, "a", "B", "é"]),
        )
        for _ in range(150)
    ]
    sorted_rows = sorted(
        rows,
        key=lambda row: [(value is None, value or 0) for value in row[1:]],
        reverse=True,
    )
    expected = {row[0]: row for row in sorted_rows}.values()

    df = create_small_df(
        spread_out, rows, "key int, number int, text string"
    ).repartition(5)
    assert_same_rows(deduplicate_by_key(df, ["key"]), expected)
    min_rows_df = df.groupBy("key").agg(
        F.min(to_sortable_struct(["number", "text"])).alias("row")
    )
    assert_same_rows(min_rows_df.select("key", "row.number", "row.text"), expected)


def test_cut_points_are_exact_across_partitions(spread_out):
    rng = random.Random(2)
    groups = {
        "continuous": [rng.gauss(0, 1) for _ in range(997)],
        "mostly_tied": [0.0] * 700 + [rng.uniform(-1, 1) for _ in range(303)],
        "single": [5.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    cut_points_df = exact_cut_points(
        create_small_df(spread_out, rows, "name string, value double"), "name", 10
    )
    assert dict(cut_points_df.collect()) == {
        name: [
            sorted(values)[math.ceil(k * len(values) / 10) - 1] for k in range(1, 10)
        ]
        for name, values in groups.items()
    }


def test_as_of_join_uses_latest_row_even_if_value_is_null(spark):
    key_schema = "Customer_ID string, snapshot_date date"
    spine_df = create_small_df(
        spark, [("a", month(n)) for n in (1, 2, 3, 5)] + [(None, month(3))], key_schema
    )
    history = [
        ("a", month(2), "cook"),
        ("a", month(4), None),
        (None, month(1), "pilot"),
    ]
    history_df = create_small_df(spark, history, f"{key_schema}, job string")
    assert_same_rows(
        join_as_of(spine_df, [history_df]).selectExpr(
            "Customer_ID", "month(snapshot_date)", "job"
        ),
        [
            ("a", 1, None),
            ("a", 2, "cook"),
            ("a", 3, "cook"),
            ("a", 5, None),
            (None, 3, None),
        ],
    )


def test_salted_join_distributes_hot_key_without_changing_result(spread_out):
    df = spread_out.range(6_000).selectExpr(
        "id", "nullif(if(id < 4000, 0, id % 500), 7) AS key"
    )
    lookup_df = spread_out.range(400).selectExpr("id AS key", "id * 10 AS found")
    hot_keys = hottest(df.groupBy("key").count(), "key", min_rows=1_000)
    joined_df = salted_left_join(df, lookup_df, ["key"], hot_keys, spread_by="id")

    assert hot_keys == [0]
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    partition_sizes = Counter(
        row.task for row in joined_df.withColumn("task", spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 1_500


def test_customer_grouping_handles_long_chains_and_hot_identifiers(spread_out):
    customer_ids = [f"c{i:03}" for i in range(400)]
    random.Random(3).shuffle(customer_ids)
    chain = customer_ids[:40]
    hot_group = customer_ids[40:390]
    singletons = customer_ids[390:]
    # Synthetic identifiers. Adjacent customers in the chain alternately share national_ref and contact_ref.
    rows = [
        (customer_id, f"n{i // 2}", f"k{(i + 1) // 2}")
        for i, customer_id in enumerate(chain)
    ]
    rows += [(customer_id, None, "broker 1") for customer_id in hot_group] * 2
    rows += [(customer_id, "unknown", "unknown") for customer_id in singletons] + [
        (singletons[0], "broker 1", None)
    ]

    identifiers_df = create_small_df(
        spread_out, rows, "Customer_ID string, national_ref string, contact_ref string"
    )
    groups = [chain, hot_group, *([customer_id] for customer_id in singletons)]
    expected = [
        (customer_id, min(group), len(group))
        for group in groups
        for customer_id in group
    ]
    assert_same_rows(group_customers(identifiers_df, hot_size=20), expected)


def test_correlations_skip_nulls_pairwise_and_are_stable_with_large_offsets(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=300)
    columns = {
        "base": base,
        "offset": 1e7 + base + rng.normal(size=300),
        "gappy": np.where(base > 0, rng.normal(size=300), np.nan),
        "flat_where_gappy": np.where(base > 0, 0.1, base),
        "absent": np.full(300, np.nan),
    }
    rows = [
        [None if math.isnan(value) else value for value in row]
        for row in zip(*columns.values(), strict=True)
    ]
    df = create_small_df(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    ).repartition(3)

    def reference_correlation(col_a: str, col_b: str) -> tuple:
        valid_mask = ~np.isnan(columns[col_a] + columns[col_b])
        x = columns[col_a][valid_mask]
        y = columns[col_b][valid_mask]
        return len(x), (
            pytest.approx(np.corrcoef(x, y)[0, 1])
            if len(set(x)) > 1 and len(set(y)) > 1
            else None
        )

    actual = {
        row[:2]: row[2:] for row in pairwise_correlations(df, list(columns)).collect()
    }
    assert actual == {
        pair: reference_correlation(*pair) for pair in combinations(columns, 2)
    }


def test_numeric_summary_supports_all_numeric_types(spark):
    df = create_small_df(
        spark,
        [("x", 1, Decimal("1.50"), None)],
        "t string, s smallint, d decimal(5,2), f float",
    )
    expected = [
        ("s", 1, 1.0, 1.0, 1.0),
        ("d", 1, 1.5, 1.5, 1.5),
        ("f", 0, None, None, None),
    ]
    assert_same_rows(summarize_numbers(df), expected)
    assert_same_rows(summarize_numbers(df, first_columns=1), expected[:1])
    assert summarize_numbers(df.select("t")).isEmpty()

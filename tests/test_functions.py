"""Tests for row-level functions against examples and Python reference implementations. Dirty inputs are synthetic."""

import csv
import math
import re
import unicodedata
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.functions.csv_text import split_fields, split_lines
from loanloom.functions.dates import (
    parse_feed_date,
    parse_iso_date,
    parse_year_first_date,
)
from loanloom.functions.numbers import parse_amount, parse_double, parse_int, percent
from loanloom.functions.text import clean, strip_garbage, tidy_underscores
from loanloom.months import month_starts
from loanloom.plans.silver import DECIMAL_LOAN_TYPES, to_silver_loans
from loanloom.runtime import create_small_df
from tests.support import month


def apply_rule(spark, rule, texts) -> dict:
    # The column name contains a dot, a space and a backtick to exercise identifier quoting.
    df = create_small_df(spark, [(text,) for text in texts], "`raw.text ``x` string")
    return dict(df.select("*", rule("raw.text `x")).collect())


def enumerate_strings(alphabet: list[str], max_length: int) -> set[str]:
    return {
        "".join(parts)
        for length in range(max_length + 1)
        for parts in product(alphabet, repeat=length)
    }


def reference_clean_text(text: str) -> str | None:
    printable = "".join(
        char for char in text if not unicodedata.category(char).startswith("C")
    )
    words = re.split("Ã‚|Ã¯Â»Â¿|\u00a0| ", printable)
    normalized = " ".join(filter(None, words))
    return "_".join(filter(None, normalized.split("_"))).removesuffix("_p") or None


def reference_parse_number(text: str) -> float | None:
    stripped = "".join(
        char for char in reference_clean_text(text) or "" if char not in "$%, "
    )
    if set(stripped) - set("0123456789+-.eE"):
        return None
    try:
        return float(stripped) if math.isfinite(float(stripped)) else None
    except ValueError:
        return None


EXAMPLES = {
    parse_feed_date: {
        "2023/1/5": date(2023, 1, 5),
        "2023.01.05": date(2023, 1, 5),
        "01/02/2023": date(2023, 1, 2),
        "2/29/2024": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "13/01/2023",
                "2023/01.05",
                "2023-02-30",
                "1/1/23",
                "0000-01-01",
                "2023-01-01 00:00",
            ]
        ),
        **dict.fromkeys(["", None]),
    },
    parse_year_first_date: {
        "2023/1/5": date(2023, 1, 5),
        "2023-01-05": date(2023, 1, 5),
        **dict.fromkeys(["01/02/2023", "2023.01.05", "2023/01-05", "2023-01-05\n"]),
    },
    parse_iso_date: {
        " 2023-2-3 ": date(2023, 2, 3),
        "2023-02-03 10:15:00": date(2023, 2, 3),
        "2023-02": date(2023, 2, 1),
        "2023": date(2023, 1, 1),
        **dict.fromkeys(["2023/02/03", "20230203", "2023-02-03 or so"]),
    },
    strip_garbage: {
        "  a   b ": "a b",
        "a\tb\nc": "abc",
        "a\u200bb": "ab",
        "a\u00a0b": "a b",
        "aÃ‚b": "a b",
        "Ã¯Â»Â¿a": "a",
        "a\u2003b": "a\u2003b",
        "a" + " " * 50_000 + "b": "a b",
        "   ": None,
    },
    tidy_underscores: {
        "__a___b_": "a_b",
        "____": None,
        "abc_p_": "abc",
        "a_p_p": "a_p",
        "_p": "p",
        "_ a": " a",
    },
    parse_double: {
        **{
            "$1, 234.50": 1234.5,
            "12%": 12.0,
            "-500": -500.0,
            "1e3": 1000.0,
            "23_": 23.0,
            "1,5": 15.0,
        },
        **dict.fromkeys(
            [
                "(100)",
                "n/a",
                "NaN",
                "Infinity",
                "1e999",
                "-1e999",
                "12d",
                "1_000",
                "٣",
                "",
            ]
        ),
    },
    parse_int: {
        **{
            "3.7": 3,
            "-3.7": -3,
            ".5": 0,
            "-.5": 0,
            "+7": 7,
            "$1,200": 1200,
            "0.99999999999999999999": 0,
        },
        **{
            "2147483647.9": 2**31 - 1,
            "-2147483648": -(2**31),
            "2147483648": None,
            "1e3": None,
            "1.5e3": None,
        },
    },
    parse_amount: {
        " 2.5 ": 2.5,
        "1.25E+2": 125.0,
        **dict.fromkeys(["$5", "1,000", "1e39", "NaN", "1f", "\t5"]),
    },
    split_lines: {
        "\ufeffa\r\n\nb\rc\n": ["a", "b\rc"],
        "\ufeff\ufeffa": ["\ufeffa"],
        "": [],
        None: None,
    },
    split_fields: {
        'a,"b,""c""", d ,,""': ["a", 'b,"c"', " d ", None, None],
        "a\\,b": ["a\\", "b"],
        **dict.fromkeys(['a"b', '"a"b', '"a', ' "a"']),
    },
}


@pytest.mark.parametrize("rule", EXAMPLES, ids=lambda rule: rule.__name__)
def test_examples(any_mode, rule):
    assert apply_rule(any_mode, rule, EXAMPLES[rule]) == EXAMPLES[rule]


def test_clean_matches_reference_on_all_short_strings(spark):
    texts = enumerate_strings(["_", "p", "a", " ", "\t", "\u00a0", "Ã", "‚"], 5)
    assert apply_rule(spark, clean, texts) == {
        text: reference_clean_text(text) for text in texts
    }


def test_parse_double_matches_reference_on_all_short_strings(spark):
    texts = enumerate_strings(["1", ".", "-", "e", "_", "p", "$", " "], 5)
    assert apply_rule(spark, parse_double, texts) == {
        text: reference_parse_number(text) for text in texts
    }


def test_split_fields_matches_csv_module_on_valid_lines(spark):
    parsed = apply_rule(
        spark, split_fields, enumerate_strings(["a", ",", '"'], 7) - {""}
    )
    valid = {line: fields for line, fields in parsed.items() if fields is not None}
    assert valid == {
        line: [field or None for field in next(csv.reader([line], strict=True))]
        for line in valid
    }
    assert all('"' in line for line in parsed.keys() - valid.keys())


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.dates(), min_size=30, max_size=60))
def test_supported_formats_parse_to_same_date(spark, days):
    formats = [
        "{0.year:04}-{0.month}-{0.day}",
        "{0}",
        "{0.month}-{0.day:02}-{0.year:04}",
    ]
    expected = {
        fmt.format(day).replace("-", sep): day
        for day, fmt, sep in product(days, formats, "-/.")
    }
    assert apply_rule(spark, parse_feed_date, expected) == expected


def test_decimal_amounts(any_mode):
    expected = {
        "0.005": "0.01",
        "-0.005": "-0.01",
        "1e2": "100.00",
        "1e-999999999": "0.00",
        "0e99": "0.00",
    }
    expected |= dict.fromkeys(["1e16", "1e999999999", "0f", "$1"])
    assert (
        apply_rule(
            any_mode,
            lambda name: parse_amount(name, "decimal(18,2)").cast("string"),
            expected,
        )
        == expected
    )


def test_percent_rounds_half_up(any_mode):
    counts_df = create_small_df(
        any_mode, [(201, 20_000), (1, 3), (1, 800), (0, 0)], "part bigint, whole bigint"
    )
    assert [row[0] for row in counts_df.select(percent("part", "whole")).collect()] == [
        1.01,
        33.33,
        0.13,
        None,
    ]


def test_delinquency(any_mode):
    cases = {
        (month(3), "100", "0"): (0, None, 0),
        (month(3), "100", "100"): (1, month(2), 28),
        (month(3), "100", "250"): (3, date(2022, 12, 1), 90),
        (month(3), "0", "50"): (0, None, None),
        (month(3), None, "50"): (0, None, None),
        (month(3), "100", None): (0, None, 0),
        (month(3), "100", "-150"): (-1, None, 0),
        (date(2023, 3, 31), "100", "100"): (1, date(2023, 2, 28), 31),
        (month(3), "0.1", "0.3"): (4, date(2022, 11, 1), 120),
        (month(3), "1", "2000000000"): (2_000_000_000, None, None),
        (month(3), "1e-30", "1e30"): (0, None, None),
    }
    loans_df = create_small_df(
        any_mode, cases, "snapshot_date date, due_amt string, overdue_amt string"
    )
    loans_df = loans_df.selectExpr("*", "'4' AS installment_num")
    assert [row[-4:] for row in to_silver_loans(loans_df).collect()] == [
        (4, *expected) for expected in cases.values()
    ]
    assert (
        to_silver_loans(loans_df.filter("due_amt = '0.1'"), DECIMAL_LOAN_TYPES)
        .first()
        .installments_missed
        == 3
    )


def test_month_starts():
    assert month_starts("2022-12-15", "2023-02-01") == (
        date(2022, 12, 1),
        month(1),
        month(2),
    )
    assert month_starts("2023-03-20", "2023-03-05") == (month(3),)
    assert month_starts("2023-03-01", "2023-02-28") == ()

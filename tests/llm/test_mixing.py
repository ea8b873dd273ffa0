import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from loanloom.llm.documents import doc_key
from loanloom.llm.mixing import Mixture, leaf_budgets, mix_documents
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, physical_plan

LEVELS_SCHEMA = "domain string, lang string, source string"
SUPPLY = {
    ("web", "en", "scarce"): 20,
    ("web", "en", "plenty"): 1000,
    ("web", "de", "plenty"): 5000,
    ("books", "en", "plenty"): 9000,
    ("books", "en", "banned"): 9000,
}
WEIGHTS = {
    "domain": {"web": 4},
    "lang": {"en": 9, ("web", "en"): 3},
    "source": {"banned": 0},
}


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (50, [15, 15, 10, 10]),
        (1000, [20, 580, 200, 200]),
        (5000, [20, 1000, 2980, 1000]),
        (10_000, [20, 1000, 5000, 3980]),
        (99_999, [20, 1000, 5000, 9000]),
    ],
    ids=[
        "no_shortage",
        "sibling_source",
        "sibling_language",
        "sibling_domain",
        "all_exhausted",
    ],
)
def test_unused_budget_is_redistributed_to_nearest_siblings(spark, total, expected):
    docs = documents(
        spark, [(tokens, "", *path) for path, tokens in SUPPLY.items()], LEVELS_SCHEMA
    )
    budgets = leaf_budgets(
        docs,
        Mixture(weights=WEIGHTS, total_tokens=total, max_epochs=1),
        tokens=col("doc_id"),
    )
    assert {tuple(row.path): row.budget for row in budgets.collect()} == dict(
        zip(SUPPLY, expected, strict=False)
    )


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(salted):
    rng = random.Random(1)
    paths = [("web", "en", "hot")] * 12 + [
        ("web", "en", "small"),
        ("web", None, "x"),
        ("web", "x", None),
    ]
    rows = [
        (doc_id, random_text(rng, rng.randint(0, 30)), *rng.choice(paths))
        for doc_id in range(900)
    ]
    rows += [
        (*row, None, None, "long" if row[0] == -4 else None)
        for row in make_edge_case_documents()
    ]
    mixture = Mixture(
        weights={"domain": {"web": 9}}, total_tokens=10_007, max_epochs=3, seed=5
    )
    extra_columns = ["row", "leaf", "reading", "tokens", "path"]
    docs = with_conflicting_columns(
        documents(salted, rows, LEVELS_SCHEMA), [*extra_columns, "n_tokens"]
    )

    remaining_budgets = {
        tuple(row.path): row.budget for row in leaf_budgets(docs, mixture).collect()
    }
    assert sum(remaining_budgets.values()) == 10_007
    sort_keys_col = array(
        *(
            xxhash64(lit(5).cast("long"), lit(epoch).cast("long"), doc_key())
            for epoch in range(3)
        )
    )
    rows_by_sort_key = defaultdict(list)
    for *row, sort_keys in docs.select(*docs.columns[:5], sort_keys_col).collect():
        for epoch, sort_key in enumerate(sort_keys):
            rows_by_sort_key[epoch, sort_key].append(
                (*row, *extra_columns, len(split_words(row[1])), epoch, sort_key)
            )
    expected = []
    for _, group in sorted(rows_by_sort_key.items()):
        if remaining_budgets[group[0][2:5]] > 0 and group[0][-3]:
            remaining_budgets[group[0][2:5]] -= sum(row[-3] for row in group)
            expected += group
    assert {row[-2] for row in expected} == {0, 1, 2}

    mixed = mix_documents(docs, mixture)
    assert_same_rows(mixed, expected)
    assert not any(
        operator in physical_plan(mixed)
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_empty_input(spark):
    assert mix_documents(documents(spark, [], LEVELS_SCHEMA), Mixture()).collect() == []


@pytest.mark.parametrize(
    "settings",
    [{"weights": {"lang": {"en": -1}}}, {"weights": {"size": {}}}, {"max_epochs": 0}],
)
def test_rejects_invalid_mixture_settings(settings):
    with pytest.raises(ValueError):
        Mixture(**settings)

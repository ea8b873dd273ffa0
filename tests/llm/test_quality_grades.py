import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from loanloom.llm.corpus import CLEAN, JUNK, MIN_CLEAN_PROBABILITY, TOXIC, table
from loanloom.llm.ordinal_regression import OrdinalModel, fit_ordinal, loss_gradient
from loanloom.llm.quality_grades import (
    TrainingConfig,
    fit_grader,
    extract_text_features,
    with_grades,
)
from loanloom.runtime import create_small_df
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_folder


def simulate_ordinal_data(
    size: int,
) -> tuple[OrdinalModel, np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    model = OrdinalModel(
        np.array([1, 2, 4, 5]), np.array([-1.5, 0.2, 1.0]), rng.normal(0, 1.5, 12)
    )
    feature_mask = rng.random((size, 12)) < 0.3
    features = np.nonzero(feature_mask)[1]
    counts = feature_mask.sum(axis=1)
    levels = (
        model.grade_probabilities(features, counts).cumsum(axis=1)
        < rng.random((size, 1))
    ).sum(axis=1)
    return model, features, counts, levels


def test_gradient_matches_finite_differences():
    model, features, counts, levels = simulate_ordinal_data(50)
    parameters = np.append(model.weights, [0.3, -0.2, 0.8])

    def loss(theta: np.ndarray) -> float:
        thresholds = theta[14] - np.array(
            [np.exp(theta[12]) + np.exp(theta[13]), np.exp(theta[13]), 0]
        )
        probabilities = OrdinalModel(
            model.grades, thresholds, theta[:12]
        ).grade_probabilities(features, counts)
        return -np.log(probabilities[np.arange(50), levels]).sum()

    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(15)
    ]
    np.testing.assert_allclose(
        loss_gradient(parameters, 12, features, counts, levels),
        numerical_gradient,
        atol=1e-5,
    )


def test_fit_recovers_weights_and_ordered_thresholds():
    model, features, counts, levels = simulate_ordinal_data(20_000)
    fitted = fit_ordinal(
        features, counts, model.grades[levels], 12, penalty=0.1, iterations=100
    )
    np.testing.assert_array_equal(fitted.grades, model.grades)
    np.testing.assert_allclose(fitted.thresholds, model.thresholds, atol=0.15)
    np.testing.assert_allclose(fitted.weights, model.weights, atol=0.2)


def test_text_features_are_independent_of_other_rows_in_batch():
    texts = ["Ähm ähm", "", "ähm ähm ähm", "ähm", "...", "a long-winded sentence!"]
    features, counts = extract_text_features(pa.array(texts), 1 << 20)
    unbatched_features = [
        extract_text_features(pa.array([text]), 1 << 20)[0].tolist() for text in texts
    ]
    assert [
        part.tolist() for part in np.split(features, np.cumsum(counts)[:-1])
    ] == unbatched_features


def test_held_out_junk_and_toxic_documents_are_rejected(spark):
    folder = sample_folder("sf0.1")
    docs = table(spark, folder, "documents")
    ratings = table(spark, folder, "labels").selectExpr(
        "doc_id", "quality * (2 - toxic) AS grade"
    )
    is_held_out = pmod(F.hash("doc_id"), lit(5)) == 0
    model = fit_grader(docs, ratings.where(~is_held_out))
    graded = with_grades(
        docs.join(ratings.where(is_held_out), "doc_id"),
        model,
        CLEAN,
        MIN_CLEAN_PROBABILITY,
    )
    means = (
        graded.select("grade", "expected_grade", "selected")
        .toArrow()
        .to_pandas()
        .groupby("grade")
        .mean()
    )
    assert means.expected_grade.is_monotonic_increasing
    assert (
        means.selected[JUNK] < 0.02
        and means.selected[TOXIC] < 0.1
        and means.selected[CLEAN] > 0.98
    )


def test_handles_edge_case_documents_and_ratings(spark):
    rng = random.Random(2)
    rated_rows = [
        (doc_id, f"{random_text(rng, 20)} {('dull', 'fair', 'fine')[doc_id % 3]}")
        for doc_id in range(150)
    ]
    grades = [(doc_id, 1.0 + doc_id % 3) for doc_id in range(150)]
    grades += [
        grades[0],
        (None, 1.0),
        (3, None),
        (4, float("nan")),
        (999, 7.0),
        (-1, 2.0),
        (-6, 1.0),
        (-6, 3.0),
    ]
    rows = [
        *rated_rows,
        *make_edge_case_documents(),
        (200, f"{random_text(rng, 20)} dull"),
        (201, f"{random_text(rng, 20)} FINE!"),
    ]
    extra_columns = ["computed", "grade", "grades", "features"]
    docs = with_conflicting_columns(
        documents(spark, rows), [*extra_columns, "selected"]
    )
    model = fit_grader(
        docs,
        create_small_df(spark, grades, "doc_id long, grade double"),
        TrainingConfig(max_examples=140),
    )
    assert model.grades.tolist() == [1, 2, 3]

    graded = with_grades(docs, model, min_grade=3).collect()
    assert_same_rows(
        [row[:6] for row in graded], [(*row, *extra_columns) for row in rows]
    )
    assert all(
        1 <= row.expected_grade <= 3 and row.selected == (row.tail_probability >= 0.5)
        for row in graded
    )
    by_id = {row.doc_id: row for row in graded}
    assert by_id[-1].expected_grade == by_id[-2].expected_grade
    assert not by_id[200].selected and by_id[201].selected


@pytest.mark.parametrize(
    ("bound", "examples"), [({"max_examples": 7}, 7), ({"max_text_bytes": 45}, 5)]
)
def test_training_sample_respects_size_limits(spark, bound, examples):
    docs = spark.range(100).selectExpr(
        "id AS doc_id", "'ten bytes.' AS text", "id AS grade"
    )
    assert len(fit_grader(docs, docs, TrainingConfig(**bound)).grades) == examples


@pytest.mark.parametrize(
    ("grades", "expected"), [([], (None, None, True)), ([(1, 0)], (0.0, 0.0, False))]
)
def test_handles_fewer_than_two_distinct_grades(spark, grades, expected):
    docs = documents(spark, [(1, "some text")])
    model = fit_grader(docs, create_small_df(spark, grades, "doc_id long, grade int"))
    assert with_grades(docs, model, min_grade=1).first()[2:] == expected
    assert with_grades(documents(spark, []), model, min_grade=1).collect() == []

"""Tests for model quality on held-out months and the absence of data leakage."""

import math
from collections.abc import Callable
from datetime import date
from pathlib import Path
from threading import get_ident

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from loanloom.feeds import ENTITY_KEY
from loanloom.models import default_risk
from loanloom.models.early_warning import next_month_arrears_scores
from loanloom.models.evaluation import evaluate_scores
from loanloom.models.risk_model import RiskModel, train
from loanloom.models.scorecard import TERMS, default_scorecard_fit, fit_scorecard
from loanloom.models.terms import (
    Features,
    Term,
    count_feature_bins,
    profile_from_counts,
    profile_features,
)
from loanloom.months import month_starts
from loanloom.runtime import create_small_df
from tests.plain_sql import SqlCatalog
from tests.support import (
    assert_same_rows,
    deliver,
    month,
    physical_plan,
    sample_folder,
    sql_frame,
)

SQL = SqlCatalog()


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = scores[labels == 1].to_numpy()[:, None]
    negatives = scores[labels == 0].to_numpy()
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def assert_calibrated_and_better_than_the_bureau(
    rows: pd.DataFrame, target: str
) -> None:
    assert rows.score.between(0, 1).all()
    labeled = rows[rows[target].isin([0, 1])]
    assert labeled.score.mean() == pytest.approx(labeled[target].mean(), abs=0.03)
    assert auc(labeled[target], labeled.score) > auc(
        labeled[target], -labeled.bureau_score.fillna(math.inf)
    )


def spy_on_fits(
    monkeypatch: pytest.MonkeyPatch, measure: Callable[[DataFrame], object]
) -> list:
    """Patch `LogisticRegression.fit` and return a list that records `measure(rows)` for each subsequent call."""
    calls, fit = [], LogisticRegression.fit
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda self, rows: calls.append(measure(rows)) or fit(self, rows),
    )
    return calls


def task_sizes(rows: DataFrame) -> list[int]:
    return [size for _, size in rows.groupBy(spark_partition_id()).count().collect()]


def test_default_scores_on_holdout_months(spark, tmp_path):
    folder = sample_folder("sf0.01")
    scores_df = default_risk.default_risk_scores(spark, folder, model_dir=str(tmp_path))
    gold_pdf = sql_frame(SQL.statement("gold_feature_store"), folder)
    holdout_pdf = gold_pdf[gold_pdf.snapshot_date >= month(10)]
    scored_pdf = holdout_pdf.drop(columns="label").merge(
        scores_df.toPandas(), how="outer", validate="one_to_one"
    )
    assert len(scored_pdf) == len(holdout_pdf)
    assert_calibrated_and_better_than_the_bureau(scored_pdf, "label")

    rescored_df = default_risk.score_with_saved_model(
        spark, folder, str(tmp_path), month_starts(month(10), month(12))
    )
    assert_same_rows(rescored_df, scores_df)
    assert '"auc"' in Path(tmp_path, "model.json").read_text()


def test_holdout_labels_do_not_leak_into_default_scores(
    spark, tmp_path, delivered, delivered_rows
):
    def compute_scores(input_dir: str, model_name: str):
        return default_risk.default_risk_scores(
            spark, input_dir, model_dir=str(tmp_path / model_name)
        ).drop("label")

    flipped_labels = [
        (
            row | {"label": int(not row.get("label"))}
            if (row.get("snapshot_date") or date.min) >= month(10)
            else row
        )
        for row in delivered_rows["label_store"]
    ]
    flipped_dir = deliver(
        tmp_path / "flipped", **delivered_rows | {"label_store": flipped_labels}
    )
    assert_same_rows(
        compute_scores(flipped_dir, "one"), compute_scores(delivered, "other")
    )


def test_future_months_do_not_leak_into_early_warnings(spark, built):
    def compute_october_scores(end_month: date):
        scores_df = next_month_arrears_scores(
            spark, built.root, month_starts(month(1), end_month)
        )
        return scores_df.where("month(snapshot_date) = 10").drop("fell_behind")

    assert_same_rows(
        compute_october_scores(month(10)), compute_october_scores(month(12))
    )


def test_scorecard_converges_to_optimum(spark, delivered):
    gold_pdf = sql_frame(SQL.statement("gold_feature_store"), delivered).query(
        "label in (0, 1)"
    )
    features = gold_pdf[list(TERMS)]
    design = (
        ((features - features.mean()) / features.std(ddof=0))
        .fillna(0)
        .assign(intercept=1.0)
        .to_numpy()
    )
    weights = np.zeros(len(TERMS) + 1)
    ridge = np.diag([0.01] * len(TERMS) + [0])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - gold_pdf.label) / len(gold_pdf) + ridge @ weights
        weights -= np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design / len(gold_pdf) + ridge, gradient
        )

    fitted_pdf = (
        default_scorecard_fit(spark, delivered)
        .toPandas()
        .set_index("term")
        .loc[[*TERMS, "intercept"]]
    )
    assert fitted_pdf.coefficient.to_numpy() == pytest.approx(weights, abs=1e-4)
    assert fitted_pdf.mean_value.to_numpy()[:-1] == pytest.approx(
        features.mean().to_numpy()
    )
    assert fitted_pdf.std_value.to_numpy()[:-1] == pytest.approx(
        features.std(ddof=0).to_numpy()
    )


def test_scorecard_handles_degenerate_features_and_single_class(spark):
    df = spark.range(40).selectExpr(
        "int(id < 10) AS label", "0.1D AS flat", "double(NULL) AS absent"
    )
    expected = [
        ("flat", 0.1, 0.0, 0.0),
        ("absent", None, None, 0.0),
        ("intercept", None, None, math.log(1 / 3)),
    ]
    assert_same_rows(fit_scorecard(df, ["flat", "absent"]), expected)
    assert [
        row.coefficient
        for row in fit_scorecard(df.where("label = 1"), ["flat"]).collect()
    ] == [None, None]


def test_single_class_training_predicts_nonzero_probability(spark):
    df = spark.range(50).selectExpr("0 AS label", "double(id) AS amount")
    scores = df.select(train(df, "label", Features(["amount"])).score()).collect()
    assert all(0 < score < 0.1 for (score,) in scores)


def test_large_training_set_is_repartitioned_without_changing_model(spark, monkeypatch):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "int(id % 7 < id % 3) AS label", "id % 7 AS debt"
    )
    partition_sizes = spy_on_fits(monkeypatch, task_sizes)
    repartitioned = train(df, "label", Features(["debt"]))
    assert max(partition_sizes[0]) <= 150_000
    assert sum(partition_sizes[0]) == 200_002

    monkeypatch.setattr("loanloom.models.risk_model.ROWS_PER_TASK", 200_000)
    baseline = train(df, "label", Features(["debt"]))
    assert max(partition_sizes[1]) == 200_000
    assert [repartitioned.intercept, *repartitioned.weights] == pytest.approx(
        [baseline.intercept, *baseline.weights]
    )


def test_reasons_are_top_positive_feature_contributions(spark):
    terms = [
        Term("debt", "debt"),
        Term("age", "age - 40"),
        Term("job", "double(job = 'cook')"),
    ]
    model = RiskModel(intercept=0.0, terms=terms, weights=[1.0, -0.1, 0.5])
    customers = [
        ("risky", month(1), 1.0, 20.0, "cook"),
        ("safe", month(1), 0.0, 40.0, "pilot"),
    ]
    df = create_small_df(
        spark,
        customers,
        "Customer_ID string, snapshot_date date, debt double, age double, job string",
    )
    score = 1 / (1 + math.exp(-3.5))
    assert_same_rows(
        default_risk.explain_scores(df, model, reasons=2).drop("snapshot_date"),
        [
            ("risky", score, 1, "age", "20.0", 2.0),
            ("risky", score, 2, "debt", "1.0", 1.0),
            ("safe", 0.5, *[None] * 4),
        ],
    )


def test_explained_scores_match_published_scores(spark, tmp_path, built):
    scores_df = default_risk.default_risk_scores(
        spark, built.root, model_dir=str(tmp_path)
    ).drop("label")
    reasons_df = default_risk.default_score_reasons(spark, built.root)
    assert_same_rows(reasons_df.select(*ENTITY_KEY, "score").distinct(), scores_df)


def test_explains_scores_from_saved_candidate_model(spark, tmp_path, built):
    settings = default_risk.CANDIDATES["banded_scorecard"]
    scores_df = default_risk.default_risk_scores(
        spark, built.root, model_dir=str(tmp_path), settings=settings
    )
    reasons_df = default_risk.default_score_reasons(
        spark, built.root, model_dir=str(tmp_path)
    )
    assert_same_rows(
        reasons_df.select(*ENTITY_KEY, "score").distinct(), scores_df.drop("label")
    )


@pytest.mark.parametrize("name", default_risk.CANDIDATES)
def test_rare_flags_and_categories_affect_score(spark, name):
    df = spark.range(10_000).selectExpr(
        "int(id % 100 < 3) AS label",
        "int(id % 100 = 0) AS flag",
        "CASE id % 100 WHEN 1 THEN 'named' WHEN 2 THEN 'unnamed' ELSE 'usual' END AS job",
    )
    model = train(
        df,
        "label",
        Features(["flag"], ["job"], named_categories=2),
        default_risk.CANDIDATES[name],
    )
    *rare_scores, baseline_score = (
        score for (score,) in df.select(model.score()).take(4)
    )
    assert min(rare_scores) > 3 * baseline_score


def test_each_backtest_fold_matches_model_trained_on_prior_months(spark):
    df = spark.range(900).selectExpr(
        "make_date(2023, 1 + id DIV 300, 1) AS snapshot_date",
        "int(id % 7 < 2) AS label",
        "double(id % 7 + id DIV 100) AS debt",
        "if(id >= 300 AND id % 7 = 0, 'new', 'old') AS occupation",
    )
    folds = default_risk.backtest(
        df, {"ridge": default_risk.CANDIDATES["ridge"]}, warm_up=1
    ).collect()
    assert len(folds) == 2
    for fold in folds:
        model = train(
            df.where(df.snapshot_date < fold.snapshot_date),
            "label",
            default_risk.default_features(df),
        )
        scored_df = df.where(df.snapshot_date == fold.snapshot_date).withColumn(
            "score", model.score()
        )
        assert fold.log_loss == pytest.approx(
            evaluate_scores(scored_df, "label").first().log_loss
        )
    assert default_risk.backtest(df, warm_up=3).collect() == []


def test_large_backtest_folds_run_sequentially_with_bounded_partition_sizes(
    spark, monkeypatch
):
    df = spark.range(900, numPartitions=1).selectExpr(
        "make_date(2023, 1 + id DIV 300, 1) AS snapshot_date",
        "int(id % 7 < id % 3) AS label",
        "id % 7 AS debt",
    )
    monkeypatch.setattr("loanloom.models.risk_model.ROWS_PER_TASK", 200)
    monkeypatch.setattr(default_risk, "CACHED_ROWS_PER_CORE", 1)
    fit_calls = spy_on_fits(monkeypatch, lambda rows: (get_ident(), task_sizes(rows)))
    default_risk.backtest(df, {"ridge": default_risk.CANDIDATES["ridge"]}, warm_up=1)
    thread_ids, partition_sizes = zip(*fit_calls, strict=True)
    assert len(set(thread_ids)) == 1
    assert list(map(sum, partition_sizes)) == [302, 602]
    assert max(map(max, partition_sizes)) <= 200


def test_profile_from_monthly_counts_matches_direct_profile(spark):
    df = spark.range(600).selectExpr(
        "id DIV 200 AS period",
        "if(id % 9 = 0, NULL, id % 150 - id / 7) AS debt",
        "if(id % 11 = 0, NULL, string(id % (2 + id DIV 100))) AS job",
    )
    features = Features(["debt"], ["job"], named_categories=2)
    counts = count_feature_bins(df, features, by=["period"])
    assert profile_from_counts(
        counts.where("period < 2"), features
    ) == profile_features(df.where("period < 2"), features)


def test_terms_are_excluded_from_whole_stage_codegen(spark, monkeypatch):
    plans = spy_on_fits(monkeypatch, physical_plan)
    train(
        spark.range(50).selectExpr("int(id % 2) AS label", "double(id) AS amount"),
        "label",
        Features(["amount"]),
    )
    term_nodes = [node for node in plans[0].splitlines() if "least(greatest(" in node]
    assert term_nodes and not any("*(" in node for node in term_nodes)


def test_backtest_uses_expanding_window_and_selects_lowest_log_loss(spark):
    results = default_risk.default_model_backtest(
        spark, sample_folder("sf0.01"), warm_up=8
    ).toPandas()
    assert set(results.model) == set(default_risk.CANDIDATES)
    assert (results.auc > 0.65).all()
    for _, folds in results.sort_values("snapshot_date").groupby("model"):
        assert list(folds.snapshot_date) == [month(10), month(11), month(12)]
        assert list(folds.training_rows.diff()[1:]) == list(folds.judged_rows[:-1])
        assert folds.overall_log_loss.to_numpy() == pytest.approx(
            np.average(folds.log_loss, weights=folds.judged_rows)
        )
    assert set(results.model[results.chosen]) == {
        results.model[results.overall_log_loss.idxmin()]
    }


def test_models_handle_extreme_and_infinite_values(spark):
    df = spark.range(60).selectExpr(
        "int(id % 2) AS label",
        "if(id = 0, 1e200D, id) AS huge",
        "if(id < 9, double('Infinity'), id) AS overflowed",
    )
    columns = ["huge", "overflowed"]
    assert all(
        math.isfinite(row.coefficient) for row in fit_scorecard(df, columns).collect()
    )
    assert all(
        0 < score < 1
        for (score,) in df.select(
            train(df, "label", Features(columns)).score()
        ).collect()
    )


def test_evaluation_metrics(spark):
    df = create_small_df(
        spark,
        [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.2), (None, 0.7)],
        "label int, score double",
    )
    log_loss = -math.log(0.9 * 0.5 * 0.5 * 0.8) / 4
    assert_same_rows(
        evaluate_scores(df, "label"), [(4, 0.5, 0.525, 0.875, log_loss, 0.1375)]
    )


def test_auc_distinguishes_nearly_equal_scores(spread_out):
    df = spread_out.range(1000).selectExpr(
        "int(id >= 500) AS label", "0.5D + id * 1e-12 AS score"
    )
    assert evaluate_scores(df, "label").first().auc == 1

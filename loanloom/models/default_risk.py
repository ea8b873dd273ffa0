"""Default risk modeling on the feature store label. `folder` is a built data mart or a folder of raw source files."""

import logging
from collections.abc import Mapping
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dense_rank,
    explode,
    expr,
    lit,
    map_from_arrays,
)
from pyspark.sql.types import NumericType

from loanloom.feeds import ENTITY_KEY
from loanloom.functions.fragments import quoted
from loanloom.models.evaluation import evaluate_scores
from loanloom.models.risk_model import (
    RiskModel,
    Settings,
    in_bounded_tasks,
    train,
    train_each,
)
from loanloom.models.terms import (
    Features,
    NumericEncoding,
    count_feature_bins,
    profile_from_counts,
)
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.columns import columns_of_type
from loanloom.operators.reshape import union_all
from loanloom.plans.layers import open_layers
from loanloom.runtime import (
    create_persistent_folder,
    materialize,
    run_concurrently,
    create_small_df,
)

log = logging.getLogger(__name__)

TRAINED_THROUGH = date(2023, 9, 1)

CATEGORICAL_COLUMNS = ("occupation", "credit_mix", "payment_behaviour")
MONETARY_COLUMNS = (
    "annual_income",
    "monthly_expense",
    "savings_balance",
    "credit_limit",
    "income_per_click",
)

# Candidate models compared in the backtest. The first is the default for the scoring jobs.
CANDIDATES = {
    "ridge": Settings(),
    "lasso": Settings(penalty=15, lasso_share=1.0),
    "banded_scorecard": Settings(penalty=300, shape=NumericEncoding(bands=4)),
}

# Each running fit caches its training data, so fold concurrency is limited to this many cached rows per core.
CACHED_ROWS_PER_CORE = 750_000


def default_features(gold: DataFrame) -> Features:
    """Select all numeric and low-cardinality categorical features, excluding names, contact details and remarks."""
    numeric_cols = [
        name for name in columns_of_type(gold, NumericType) if name != "label"
    ]
    return Features(
        numeric_cols,
        [name for name in CATEGORICAL_COLUMNS if name in gold.columns],
        long_tailed=MONETARY_COLUMNS,
    )


def default_risk_scores(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    trained_through: date = TRAINED_THROUGH,
    model_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train on months up to and including `trained_through` and predict the probability of default for later rows.

    The model is saved with its evaluation metrics on the scored months and can be loaded with `RiskModel.load`.
    If `model_dir` is omitted, it is saved to a new directory in the cluster's shared storage and the path is logged.
    """
    gold = _load_model_inputs(spark, folder, months)
    model = _train_through(gold, trained_through, settings)
    holdout_df = gold.filter(col("snapshot_date") > trained_through)
    scores_df = holdout_df.select(*ENTITY_KEY, "label", model.score().alias("score"))

    model_dir = model_dir or create_persistent_folder(spark, "default-model")
    metrics = evaluate_scores(scores_df, "label").first().asDict()
    metadata = {
        "trained_through": str(trained_through),
        "settings": asdict(settings),
        "quality": metrics,
    }
    model.save(spark, model_dir, metadata)
    log.info(
        "Saved the default model to %s. On the scored months: %s", model_dir, metrics
    )
    return scores_df


def score_with_saved_model(
    spark: SparkSession, folder: str, model_dir: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Predict the probability of default for every feature store row in `months` using a saved model."""
    score = RiskModel.load(spark, model_dir).score()
    return (
        open_layers(spark, folder, months)
        .gold()
        .select(*ENTITY_KEY, "label", score.alias("score"))
    )


def default_score_reasons(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    trained_through: date = TRAINED_THROUGH,
    reasons: int = 3,
    model_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run `explain_scores` on the rows after `trained_through`.

    Loads the model from `model_dir` if provided; otherwise trains one the same way as `default_risk_scores`.
    """
    if model_dir:
        gold = open_layers(spark, folder, months).gold()
        model = RiskModel.load(spark, model_dir)
    else:
        gold = _load_model_inputs(spark, folder, months)
        model = _train_through(gold, trained_through, settings)
    return explain_scores(
        gold.filter(col("snapshot_date") > trained_through), model, reasons
    )


def explain_scores(gold: DataFrame, model: RiskModel, reasons: int = 3) -> DataFrame:
    """Return each row's score with its largest positive feature contributions, ranked from 1.

    `contribution` is the feature's effect on the log odds relative to a typical customer. A row with
    no positive contributions appears once, with null reason columns.
    """
    top_reasons_expr = f"slice(sort_array(filter(effects, it -> it.contribution > 0), false), 1, {reasons})"
    return (
        gold.select(
            *ENTITY_KEY, model.score().alias("score"), model.effects().alias("effects")
        )
        .selectExpr(
            *ENTITY_KEY,
            "score",
            f"posexplode_outer({top_reasons_expr}) AS (index, reason)",
        )
        .selectExpr(
            *ENTITY_KEY,
            "score",
            "index + 1 AS reason_rank",
            "reason.feature",
            "reason.feature_value",
            "reason.contribution",
        )
    )


def default_model_backtest(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    candidates: Mapping[str, Settings] = CANDIDATES,
    warm_up: int = 3,
) -> DataFrame:
    """Run `backtest` on the feature store. Pass the chosen candidate to `default_risk_scores` as `settings`."""
    return backtest(_load_model_inputs(spark, folder, months), candidates, warm_up)


def backtest(
    gold: DataFrame, candidates: Mapping[str, Settings] = CANDIDATES, warm_up: int = 3
) -> DataFrame:
    """Select the best of `candidates` using monthly walk-forward validation with an expanding window.

    Every labelled month after the first `warm_up` is scored by a model trained from scratch on all prior months,
    so a shorter history returns no rows. Returns one row per `model` and validation month with that month's metrics,
    the model's `overall_log_loss` across all validation rows, and a `chosen` flag for the model with the lowest loss.
    """
    if warm_up < 1:
        raise ValueError("A model needs at least one month to learn from.")
    spark = gold.sparkSession
    labelled_df = gold.filter("label IN (0, 1)")
    month_col = col("snapshot_date")
    rows_by_month = dict(labelled_df.groupBy(month_col).count().collect())
    features = default_features(gold)
    row_count = sum(rows_by_month.values())
    bin_counts_df = materialize(
        count_feature_bins(labelled_df, features, by=["snapshot_date"])
    )

    def run_fold(history_df: DataFrame, val_month: date) -> DataFrame:
        profile = profile_from_counts(
            bin_counts_df.filter(month_col < val_month), features
        )
        models = train_each(
            history_df.filter(month_col < val_month),
            "label",
            features,
            candidates.values(),
            profile,
        )
        training_rows = lit(
            sum(count for month, count in rows_by_month.items() if month < val_month)
        ).cast("bigint")
        scores_by_model = map_from_arrays(
            lit(list(candidates)), array(*(model.score() for model in models))
        )
        columns = explode(scores_by_model).alias("model", "score"), training_rows.alias(
            "training_rows"
        )
        return materialize(
            labelled_df.filter(month_col == val_month).select(
                month_col, "label", *columns
            )
        )

    max_concurrency = max(
        CACHED_ROWS_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(row_count, 1),
        1,
    )
    feature_cols = map(quoted, [*features.numbers, *features.categories])
    with in_bounded_tasks(
        labelled_df.select(month_col, "label", *feature_cols), row_count
    ) as history_df:
        fold_dfs = run_concurrently(
            spark,
            lambda val_month: run_fold(history_df, val_month),
            sorted(rows_by_month)[warm_up:],
            max_concurrency,
        )

    empty_df = create_small_df(
        spark,
        [],
        "snapshot_date date, label int, model string, score double, training_rows long",
    )
    scores_df = union_all([empty_df, *fold_dfs])
    # These windows operate on only one row per candidate and month.
    model_window = Window.partitionBy("model")
    overall_log_loss = F.sum(expr("judged_rows * log_loss")).over(model_window) / F.sum(
        "judged_rows"
    ).over(model_window)
    return (
        evaluate_scores(
            scores_df, "label", by=["model", "snapshot_date", "training_rows"]
        )
        .withColumn("overall_log_loss", overall_log_loss)
        .withColumn(
            "chosen",
            dense_rank().over(Window.orderBy("overall_log_loss", "model")) == 1,
        )
    )


def _load_model_inputs(spark: SparkSession, folder: str, months: Months) -> DataFrame:
    layers = open_layers(spark, folder, months)
    gold = layers.gold()
    features = default_features(gold)
    columns = [*ENTITY_KEY, "label", *features.numbers, *features.categories]
    return layers.reusable(gold.selectExpr(*map(quoted, columns)))


def _train_through(
    gold: DataFrame, cutoff_month: date, settings: Settings
) -> RiskModel:
    return train(
        gold.filter(col("snapshot_date") <= cutoff_month),
        "label",
        default_features(gold),
        settings,
    )

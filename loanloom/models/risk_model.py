"""A logistic regression risk model with persistence and per-feature explanations.

The model is fitted with MLlib and stored as a list of SQL terms and their weights, so scores and
explanations are plain column expressions, and the saved file is readable by a credit officer.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from loanloom.functions.fragments import cast_to_string, literal, quoted
from loanloom.models.terms import (
    Features,
    FeatureProfile,
    NumericEncoding,
    Term,
    profile_features,
)
from loanloom.sources.files import Folder

MODEL_FILE = "model.json"

# The solver uses 8 bytes per row and term, so a task of this size needs about 120 MB for 100 terms.
ROWS_PER_TASK = 150_000


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for regularization and feature encoding.

    Attributes:
        penalty: Regularization strength relative to the summed log loss, so its effect decreases as the data grows.
        lasso_share: Elastic net mixing ratio: the L1 fraction of the penalty, which can zero out terms. The rest is L2.
        shape: How numeric features are encoded as model terms.
    """

    penalty: float = 100
    lasso_share: float = 0.0
    shape: NumericEncoding = NumericEncoding()


@dataclass(frozen=True)
class RiskModel:
    """A fitted logistic regression whose log odds are `intercept` plus the weighted sum of its terms."""

    intercept: float
    terms: Sequence[Term]
    weights: Sequence[float]

    def score(self) -> Column:
        """Return the predicted probability, which is never null."""
        weights_expr = f"array({', '.join(f'{weight!r}D' for weight in self.weights)})"
        weighted_terms = f"zip_with({_term_array_expr(self.terms)}, {weights_expr}, (term, weight) -> term * weight)"
        return expr(
            f"1 / (1 + exp(-reduce({weighted_terms}, {self.intercept!r}D, (sum, part) -> sum + part)))"
        )

    def effects(self) -> Column:
        """Return an array of structs with each feature's log-odds `contribution`, name and `feature_value`."""
        terms_by_feature = defaultdict(list)
        for term, weight in zip(self.terms, self.weights, strict=True):
            terms_by_feature[term.feature].append(f"{weight!r}D * ({term.expression})")
        struct_exprs = (
            f"struct({' + '.join(exprs)} AS contribution, {literal(name)} AS feature, {cast_to_string(name)} AS feature_value)"
            for name, exprs in terms_by_feature.items()
        )
        return expr(f"array({', '.join(struct_exprs)})")

    def save(
        self,
        spark: SparkSession,
        model_dir: str,
        metadata: Mapping[str, object] | None = None,
    ) -> None:
        """Save the model and optional `metadata` to `model_dir`, which must not already contain a model."""
        folder = Folder(spark, model_dir)
        if folder.holds(MODEL_FILE):
            raise FileExistsError(f"{model_dir} already holds a model.")
        folder.write_text(
            MODEL_FILE, json.dumps({"notes": metadata, **asdict(self)}, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RiskModel":
        model_json = Folder(spark, model_dir).read_text(MODEL_FILE)
        if not model_json:
            raise FileNotFoundError(f"{model_dir} holds no model.")
        model_data = json.loads(model_json)
        return cls(
            model_data["intercept"],
            [Term(**term) for term in model_data["terms"]],
            model_data["weights"],
        )


def train(
    rows: DataFrame, label_col: str, features: Features, settings: Settings = Settings()
) -> RiskModel:
    """Fit a model on rows where `label_col` is 0 or 1. `rows` is scanned twice, so it should be cheap to read."""
    return train_each(rows, label_col, features, [settings])[0]


def train_each(
    rows: DataFrame,
    label_col: str,
    features: Features,
    candidates: Iterable[Settings],
    profile: FeatureProfile | None = None,
) -> list[RiskModel]:
    """Fit one model per candidate as in `train`, sharing a single feature profile.

    To train on many subsets of one table, wrap it in `in_bounded_tasks` once and pass each subset with its `profile`.
    """
    feature_cols = map(quoted, dict.fromkeys([*features.numbers, *features.categories]))
    training = rows.filter(f"{label_col} IN (0, 1)").selectExpr(
        f"{label_col} AS _outcome", *feature_cols
    )
    if profile is not None:
        return [_fit(training, profile, settings) for settings in candidates]
    profile = profile_features(training, features)
    with in_bounded_tasks(training, profile.row_count) as repartitioned_df:
        return [_fit(repartitioned_df, profile, settings) for settings in candidates]


@contextmanager
def in_bounded_tasks(rows: DataFrame, row_count: int) -> Iterator[DataFrame]:
    """Repartition `rows` evenly to at most about `ROWS_PER_TASK` rows per task, using a multiple of the core count.

    Scans are partitioned by compressed size, often into just one task per core. The encoded terms are many times
    larger, and the solver caches each partition's terms as a single block that it reads on every iteration.
    """
    if row_count <= ROWS_PER_TASK:
        yield rows
        return
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(row_count / (num_cores * ROWS_PER_TASK))
    # Persist because the solver evaluates its input several times, and each pass would repeat the shuffle.
    repartitioned_df = rows.repartition(num_partitions).persist(StorageLevel.DISK_ONLY)
    try:
        yield repartitioned_df
    finally:
        repartitioned_df.unpersist()


def _fit(training: DataFrame, profile: FeatureProfile, settings: Settings) -> RiskModel:
    terms = profile.terms(settings.shape)
    # Whole-stage codegen would fuse the terms and the scan into one method too large for the JVM to compile. A no-op
    # lambda excludes this projection from that fusion, so Spark generates many small methods instead.
    label_expr = "transform(array(_outcome), it -> it)[0]"
    encoded_df = training.selectExpr(
        f"{label_expr} AS label", f"{_term_array_expr(terms)} AS terms"
    )
    # Add one pseudo-observation (a typical customer) per class to keep the log odds finite if a class is absent.
    prior_df = training.sparkSession.sql(
        f"SELECT explode(array(0, 1)), array_repeat(0D, {len(terms)})"
    )
    estimator = LogisticRegression(
        family="binomial",
        regParam=settings.penalty / (profile.row_count + 2),
        elasticNetParam=settings.lasso_share,
        standardization=False,
        tol=1e-3,
    )
    lr_model = estimator.fit(
        encoded_df.union(prior_df).withColumn("features", array_to_vector(col("terms")))
    )
    return RiskModel(
        lr_model.intercept, terms, lr_model.coefficients.toArray().tolist()
    )


def _term_array_expr(terms: Sequence[Term]) -> str:
    return f"array({', '.join(term.expression for term in terms)})"

"""A small logistic regression model with interpretable, comparable coefficients."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, expr

from loanloom.functions.fragments import quoted
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.reshape import aggregate_columns
from loanloom.plans.layers import open_layers
from loanloom.runtime import create_small_df

TERMS = (
    "click_sum",
    "income_per_click",
    "annual_income",
    "age",
    "bureau_score",
    "utilisation_ratio",
    "late_payment_count",
)

# Floating-point error can give a constant column a tiny nonzero stddev, so detect constants with min = max.
_MOMENTS = {
    "mean_value": "avg(double({column}))",
    "std_value": "if(min({column}) = max({column}), 0D, stddev_pop({column}))",
}


def default_scorecard_fit(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    terms: Sequence[str] = TERMS,
) -> DataFrame:
    """Run `fit_scorecard` on the feature store of a mart or a folder of source deliveries."""
    layers = open_layers(spark, folder, months)
    return fit_scorecard(layers.reusable(layers.gold().select("label", *terms)), terms)


def fit_scorecard(
    gold_df: DataFrame, terms: Sequence[str] = TERMS, l2_penalty: float = 0.005
) -> DataFrame:
    """Fit the model and return `mean_value`, `std_value` and `coefficient` per `term`, plus an intercept row.

    The model minimises the mean log loss of the rows labelled 0 or 1, plus `l2_penalty` times the squared
    coefficients. Terms are standardised, and missing values are imputed with the mean. All coefficients are
    null unless both classes are present.
    """
    labelled_df = gold_df.filter("label IN (0, 1)")
    moments = {
        row.column_name: row
        for row in aggregate_columns(labelled_df, ["label", *terms], _MOMENTS).collect()
    }

    intercept, coefficients = None, [None] * len(terms)
    if moments["label"].std_value:
        standardised = array(
            *(expr(_standardise_expr(moments[term])) for term in terms)
        )
        # MLlib scales the L2 penalty by 1/2, so double it to compensate.
        estimator = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, tol=1e-6, maxIter=500
        )
        model = estimator.fit(
            labelled_df.select("label", array_to_vector(standardised).alias("features"))
        )
        intercept, coefficients = model.intercept, model.coefficients.toArray().tolist()

    term_rows = [
        (term, moments[term].mean_value, moments[term].std_value, coefficient)
        for term, coefficient in zip(terms, coefficients, strict=True)
    ]
    schema = "term string, mean_value double, std_value double, coefficient double"
    return create_small_df(
        gold_df.sparkSession, [*term_rows, ("intercept", None, None, intercept)], schema
    )


def _standardise_expr(moments: Row) -> str:
    if not moments.std_value or not math.isfinite(moments.std_value):
        return "0D"
    return f"coalesce(({quoted(moments.column_name)} - {moments.mean_value!r}D) / {moments.std_value!r}D, 0D)"

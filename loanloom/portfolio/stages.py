"""Portfolio reports by arrears stage: balances, vintage curves, roll rates and forecasts.

`folder` is a built mart or a raw input directory.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    trunc,
    try_divide,
)

from loanloom.functions.delinquency import STAGES
from loanloom.functions.numbers import total
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.portfolio.panel import loan_month_panel, value_at_month_offset

UNREPORTED = "unreported"
STATES = (*STAGES, UNREPORTED)


def arrears_by_stage(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Aggregate loan and borrower counts, balance at risk and collections per month and stage."""
    month_balance = F.sum("total_balance").over(Window.partitionBy("snapshot_date"))
    return (
        loan_month_panel(spark, folder, months)
        .groupBy("snapshot_date", "stage")
        .agg(
            count("*").alias("loans"),
            count_distinct("Customer_ID").alias("customers"),
            total("balance").alias("total_balance"),
            total("overdue_amt").alias("total_overdue"),
            total("due_amt").alias("total_due"),
            total("paid_amt").alias("total_paid"),
        )
        .withColumn("balance_share", try_divide("total_balance", month_balance))
        .withColumn("collection_rate", try_divide("total_paid", "total_due"))
    )


def vintage_curves(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Compute current and ever-delinquent rates per cohort and month on book.

    A loan's cohort is the month of its earliest known start date.
    """
    loan_window = Window.partitionBy("loan_id")
    return (
        loan_month_panel(spark, folder, months)
        .withColumn("late", col("dpd") > 0)
        .withColumn(
            "cohort", trunc(F.min("loan_start_date").over(loan_window), "month")
        )
        .withColumn(
            "first_late_mob", F.min(expr("if(late, mob, NULL)")).over(loan_window)
        )
        .filter("cohort IS NOT NULL AND mob IS NOT NULL")
        .groupBy("loan_id", "cohort", "first_late_mob", "mob")
        .agg(bool_or("late").alias("late"))
        .groupBy("cohort", "mob")
        .agg(
            count("*").alias("loans"),
            count_if("late").alias("late_loans"),
            expr("count_if(first_late_mob <= mob) AS ever_late_loans"),
        )
        .selectExpr(
            "*",
            "late_loans / loans AS late_rate",
            "ever_late_loans / loans AS ever_late_rate",
        )
    )


def compute_stage_transitions(panel_df: DataFrame) -> DataFrame:
    """Aggregate loan counts and balances by month, current stage and next month's stage.

    Loans with no row in the next month transition to `unreported`.
    """
    return (
        panel_df.withColumn(
            "to_stage", coalesce(value_at_month_offset("stage", 1), lit(UNREPORTED))
        )
        .groupBy("snapshot_date", col("stage").alias("from_stage"), "to_stage")
        .agg(count("*").alias("loans"), total("balance").alias("total_balance"))
    )


def roll_rates(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Compute stage-to-stage transition rates by loan count for every month except the last."""
    transitions_df = compute_stage_transitions(
        loan_month_panel(spark, folder, months)
    ).filter(col("snapshot_date") < max(months))
    stage_loan_count = F.sum("loans").over(
        Window.partitionBy("snapshot_date", "from_stage")
    )
    return transitions_df.withColumn("roll_rate", col("loans") / stage_loan_count)


def arrears_forecast(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS, horizon: int = 12
) -> DataFrame:
    """Project the last month's portfolio `horizon` months ahead using a Markov chain of observed transitions.

    Assumes no new loans, and treats states with no observed outgoing transitions as absorbing. The chain
    runs on a single aggregated row holding the 7 x 7 transition matrix and the initial loan counts.
    """
    transitions_df = compute_stage_transitions(loan_month_panel(spark, folder, months))
    chain_df = _build_markov_chain(
        transitions_df.withColumn("is_last", col("snapshot_date") == max(months))
    )

    inflow_sql = _array_sum(
        "zip_with(book, chances, (loans, chance) -> loans * chance[target])"
    )
    step_sql = f"transform(book, (_, target) -> {inflow_sql})"
    return (
        chain_df.withColumn("months_ahead", explode(sequence(lit(1), lit(horizon))))
        .withColumn(
            "expected",
            expr(
                f"reduce(sequence(1, months_ahead), opening, (book, _) -> {step_sql})"
            ),
        )
        .withColumn("states", lit(list(STATES)))
        .selectExpr(
            "months_ahead",
            "inline(arrays_zip(states, expected)) AS (stage, expected_loans)",
        )
    )


def _build_markov_chain(transitions_df: DataFrame) -> DataFrame:
    """Return one row with the initial loan counts (`opening`) and transition matrix (`chances`), in `STATES` order."""

    def build_counts_sql(condition: str, column: str) -> str:
        sums = (
            f"coalesce(sum(loans) FILTER (WHERE {condition} AND {column} = '{state}'), 0D)"
            for state in STATES
        )
        return f"array({', '.join(sums)})"

    observed_sql = ", ".join(
        build_counts_sql(f"NOT is_last AND from_stage = '{state}'", "to_stage")
        for state in STATES
    )
    probability_sql = (
        f"coalesce(try_divide(moved, {_array_sum('leaving')}), double(origin = target))"
    )
    matrix_sql = f"transform(observed, (leaving, origin) -> transform(leaving, (moved, target) -> {probability_sql}))"
    initial_counts_sql = build_counts_sql("is_last", "from_stage")
    counts_df = transitions_df.selectExpr(
        f"{initial_counts_sql} AS opening", f"array({observed_sql}) AS observed"
    )
    return counts_df.selectExpr("opening", f"{matrix_sql} AS chances")


def _array_sum(array_sql: str) -> str:
    return f"reduce({array_sql}, 0D, (sum, value) -> sum + value)"

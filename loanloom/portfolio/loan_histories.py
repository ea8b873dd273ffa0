"""Reports on each loan's monthly history. `folder` is a built mart or a raw input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    expr,
    lag,
    max_by,
    row_number,
    when,
)

from loanloom.functions.numbers import total
from loanloom.months import DEFAULT_MONTHS, Months
from loanloom.operators.columns import cast_columns
from loanloom.plans.silver import LOAN_AMOUNTS
from loanloom.portfolio.panel import (
    PANEL_KEY,
    loan_history_window,
    loan_month_panel,
    value_at_month_offset,
)


def loan_panel_gaps(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Find gaps in each loan's monthly history, with the days past due before and after each gap."""
    window = loan_history_window()
    return (
        loan_month_panel(spark, folder, months)
        .withColumns(
            {
                "last_seen": lag("snapshot_date").over(window),
                "dpd_before": lag("dpd").over(window),
            }
        )
        .selectExpr(
            "loan_id",
            "add_months(last_seen, 1) AS gap_start",
            "add_months(snapshot_date, -1) AS gap_end",
            "int(months_between(snapshot_date, last_seen)) - 1 AS months_missing",
            "dpd_before",
            "dpd AS dpd_after",
        )
        .filter("gap_start <= gap_end")
    )


def loan_ledger_breaks(
    spark: SparkSession,
    folder: str,
    months: Months = DEFAULT_MONTHS,
    tolerance: float = 1.0,
) -> DataFrame:
    """Find loan-months whose arrears or balance do not reconcile with the previous month and the payments made.

    Rows with no record for the previous month and comparisons with null are not flagged.
    """
    panel_df = cast_columns(
        loan_month_panel(spark, folder, months), dict.fromkeys(LOAN_AMOUNTS, "double")
    )
    ledger_df = panel_df.select(
        *PANEL_KEY,
        "overdue_amt",
        (
            value_at_month_offset("overdue_amt", -1) + col("due_amt") - col("paid_amt")
        ).alias("expected_overdue"),
        "balance",
        (value_at_month_offset("balance", -1) - col("paid_amt")).alias(
            "expected_balance"
        ),
    )
    max_abs_error = expr(
        "greatest(abs(overdue_amt - expected_overdue), abs(balance - expected_balance))"
    )
    return ledger_df.filter(max_abs_error > tolerance)


def arrears_spells(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Return each loan's arrears spells (consecutive overdue months) and their outcomes.

    A spell is `open` if it reaches the last of `months`, `cured` if the next month shows no arrears,
    and `unknown` otherwise.
    """
    # Gaps and islands: subtracting the row number from each overdue month gives a constant date per spell.
    spell_key = add_months("snapshot_date", -row_number().over(loan_history_window()))
    outcome = (
        when(F.max("snapshot_date") == max(months), "open")
        .when(F.min("next_overdue") <= 0, "cured")
        .otherwise("unknown")
    )
    return (
        loan_month_panel(spark, folder, months)
        .withColumn("next_overdue", value_at_month_offset("overdue_amt", 1))
        .filter("overdue_amt > 0")
        .withColumn("run", spell_key)
        .groupBy("loan_id", "run")
        .agg(
            F.min("snapshot_date").alias("spell_start"),
            F.max("snapshot_date").alias("spell_end"),
            count("*").cast("int").alias("spell_months"),
            F.max("dpd").alias("max_dpd"),
            F.max("overdue_amt").alias("peak_overdue"),
            outcome.alias("outcome"),
        )
        .drop("run")
    )


def loan_year_summary(
    spark: SparkSession, folder: str, months: Months = DEFAULT_MONTHS
) -> DataFrame:
    """Summarize each loan's payments, maximum delinquency and latest state over `months`."""
    return (
        loan_month_panel(spark, folder, months)
        .groupBy("loan_id")
        .agg(
            max_by("Customer_ID", "snapshot_date").alias("Customer_ID"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").cast("int").alias("months_reported"),
            count_if(col("dpd") > 0).cast("int").alias("months_late"),
            F.max("dpd").alias("max_dpd"),
            F.min("first_missed_date").alias("first_missed_date"),
            total("due_amt").alias("total_due"),
            total("paid_amt").alias("total_paid"),
            max_by("balance", "snapshot_date").alias("last_balance"),
            max_by("stage", "snapshot_date").alias("last_stage"),
        )
    )

"""Delinquency measures. Each is computed from a single loan row, without using loan history."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MEASURES = ("mob", "installments_missed", "first_missed_date", "dpd")

# Arrears stages in order of increasing severity.
STAGES = ("current", "unknown", "missed_1", "missed_2", "missed_3", "missed_4_plus")


def months_on_book() -> Column:
    """Return the loan's age in instalments."""
    return expr("try_cast(installment_num AS int)")


def installments_missed(overdue: str = "overdue_amt", due: str = "due_amt") -> Column:
    """Return arrears in whole instalments, rounded up; negative after an overpayment.

    Returns 0 if nothing is due, an amount is null or the result overflows 32 bits. Decimal amounts
    divide exactly, but floating-point error can add one: 0.3 / 0.1 rounds up to 4.
    """
    return expr(
        f"coalesce(if({due} > 0, try_cast(ceil(try_divide({overdue}, {due})) AS int), NULL), 0)"
    )


def first_missed_date() -> Column:
    """Return the snapshot date minus one month per missed instalment; null if none were missed or before year 1."""
    return expr("""
        CASE WHEN installments_missed > 0
              AND installments_missed < 12 * (year(snapshot_date) - 1) + month(snapshot_date)
             THEN add_months(snapshot_date, -installments_missed)
        END""")


def days_past_due() -> Column:
    """Return the days since the first missed instalment; 0 without arrears, null if that date is unknown."""
    return expr("if(overdue_amt > 0, datediff(snapshot_date, first_missed_date), 0)")


def arrears_stage() -> Column:
    """Classify the loan into one of `STAGES`."""
    return expr("""
        CASE WHEN dpd IS NULL THEN 'unknown'
             WHEN dpd = 0 THEN 'current'
             WHEN installments_missed < 4 THEN concat('missed_', installments_missed)
             ELSE 'missed_4_plus'
        END""")

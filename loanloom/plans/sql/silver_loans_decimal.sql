-- Delinquency on exact amounts, and whether floats count the missed instalments differently.
WITH typed AS (
    SELECT loan_id, Customer_ID, snapshot_date,
           try_cast({{ decimal_text(trim(COLUMNS('_amt$|^balance$'), ' ')) }} AS DECIMAL(18, 2)),
           {{ float_amount(due_amt) }}::DOUBLE AS float_due,
           {{ float_amount(overdue_amt) }}::DOUBLE AS float_overdue
    FROM {{ ref(bronze_loans) }}
), counted AS (
    SELECT *,
           (due_amt::DECIMAL(30, 2) * 100)::HUGEINT AS due_cents,
           (overdue_amt::DECIMAL(30, 2) * 100)::HUGEINT AS overdue_cents,
           coalesce(CASE WHEN due_amt > 0
                         THEN try_cast(overdue_cents // due_cents + (overdue_cents % due_cents > 0)::INTEGER AS INTEGER)
                    END, 0) AS installments_missed,
           coalesce(CASE WHEN float_due > 0 THEN try_cast(ceil(float_overdue / float_due) AS INTEGER) END, 0)
               AS float_missed
    FROM typed
)
SELECT loan_id, Customer_ID, snapshot_date, loan_amt, due_amt, paid_amt, overdue_amt, balance, installments_missed,
       {{ moved_back(installments_missed) }} AS first_missed_date,
       CASE WHEN overdue_amt > 0 THEN snapshot_date - first_missed_date ELSE 0 END::INTEGER AS dpd,
       float_missed <> installments_missed AS float_differs
FROM counted

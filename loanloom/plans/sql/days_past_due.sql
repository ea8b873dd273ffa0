-- Days past due with its inputs.
SELECT loan_id, snapshot_date, overdue_amt, first_missed_date, dpd FROM {{ ref(silver_loans) }}

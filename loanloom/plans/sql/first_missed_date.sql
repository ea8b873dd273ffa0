-- The first missed date with its inputs.
SELECT loan_id, snapshot_date, installments_missed, first_missed_date FROM {{ ref(silver_loans) }}

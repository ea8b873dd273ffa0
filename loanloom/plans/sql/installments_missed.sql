-- Instalments missed with its inputs.
SELECT loan_id, snapshot_date, due_amt, overdue_amt, installments_missed FROM {{ ref(silver_loans) }}

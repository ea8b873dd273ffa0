-- Months on book with its input.
SELECT loan_id, snapshot_date, installment_num, mob FROM {{ ref(silver_loans) }}

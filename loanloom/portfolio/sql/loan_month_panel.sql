-- One row per loan and month, with a cleaned customer id and an arrears stage.
SELECT DISTINCT ON (loan_id, snapshot_date) *,
       CASE WHEN dpd IS NULL THEN 'unknown'
            WHEN dpd = 0 THEN 'current'
            WHEN installments_missed >= 4 THEN 'missed_4_plus'
            ELSE 'missed_' || installments_missed
       END AS stage
FROM (SELECT * REPLACE ({{ cleaned_text(Customer_ID) }} AS Customer_ID) FROM {{ ref(silver_loans) }})
WHERE loan_id IS NOT NULL
ORDER BY ALL NULLS LAST

-- Typed loans with their delinquency measures.
SELECT *, CASE WHEN overdue_amt > 0 THEN snapshot_date - first_missed_date ELSE 0 END::INTEGER AS dpd
FROM (
    SELECT *,
           installment_num AS mob,
           coalesce(CASE WHEN due_amt > 0 THEN try_cast(ceil(overdue_amt::DOUBLE / due_amt::DOUBLE) AS INTEGER) END, 0)
               AS installments_missed,
           {{ moved_back(installments_missed) }} AS first_missed_date
    FROM {{ ref(cast_schema) }}
)

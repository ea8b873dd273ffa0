-- The missing months between two rows of a loan.
SELECT loan_id, (snapshot_date + INTERVAL 1 MONTH)::DATE AS gap_start, (next_date - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', snapshot_date, next_date) - 1)::INTEGER AS months_missing, dpd AS dpd_before, dpd_after
FROM (
    SELECT *, lead(snapshot_date) OVER loan AS next_date, lead(dpd) OVER loan AS dpd_after
    FROM {{ ref(loan_month_panel) }}
    WINDOW loan AS (PARTITION BY loan_id ORDER BY snapshot_date)
)
WHERE months_missing > 0

-- Unbroken runs of months in arrears.
WITH overdue AS (
    SELECT *, month(snapshot_date) - row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS run
    FROM {{ ref(loan_month_panel) }}
    WHERE overdue_amt > 0
), spells AS (
    SELECT loan_id, min(snapshot_date) AS spell_start, max(snapshot_date) AS spell_end,
           count(*)::INTEGER AS spell_months, max(dpd) AS max_dpd, max(overdue_amt) AS peak_overdue
    FROM overdue
    GROUP BY loan_id, run
)
SELECT spells.*,
       CASE WHEN spell_end = DATE '2023-12-01' THEN 'open' WHEN later.overdue_amt <= 0 THEN 'cured' ELSE 'unknown' END
           AS outcome
FROM spells
LEFT JOIN {{ ref(loan_month_panel) }} AS later
  ON later.loan_id = spells.loan_id AND later.snapshot_date = spell_end + INTERVAL 1 MONTH

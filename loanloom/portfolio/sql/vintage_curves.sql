-- Late and ever-late loans per cohort and month on book.
WITH aged AS (
    SELECT loan_id, mob, dpd, date_trunc('month', min(loan_start_date) OVER (PARTITION BY loan_id))::DATE AS cohort,
           bool_or(dpd > 0) OVER (PARTITION BY loan_id ORDER BY mob NULLS LAST) AS ever_late
    FROM {{ ref(loan_month_panel) }}
)
SELECT cohort, mob, count(DISTINCT loan_id) AS loans, count(DISTINCT loan_id) FILTER (dpd > 0) AS late_loans,
       count(DISTINCT loan_id) FILTER (ever_late) AS ever_late_loans,
       late_loans / loans AS late_rate, ever_late_loans / loans AS ever_late_rate
FROM aged
WHERE cohort IS NOT NULL AND mob IS NOT NULL
GROUP BY cohort, mob

-- Each loan's payments, worst delinquency and latest state.
SELECT loan_id, last(Customer_ID ORDER BY snapshot_date) AS Customer_ID,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*)::INTEGER AS months_reported, (count(*) FILTER (dpd > 0))::INTEGER AS months_late,
       max(dpd) AS max_dpd, min(first_missed_date) AS first_missed_date,
       coalesce(sum(due_amt::DOUBLE), 0) AS total_due, coalesce(sum(paid_amt::DOUBLE), 0) AS total_paid,
       last(balance ORDER BY snapshot_date) AS last_balance, last(stage ORDER BY snapshot_date) AS last_stage
FROM {{ ref(loan_month_panel) }}
GROUP BY loan_id

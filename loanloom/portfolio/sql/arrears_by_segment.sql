-- Arrears by occupation and credit mix as last known.
SELECT panel.snapshot_date, occupation, credit_mix, count(*) AS loans, count(*) FILTER (dpd > 0) AS late_loans,
       late_loans / loans AS late_rate, coalesce(sum(overdue_amt::DOUBLE), 0) AS total_overdue
FROM {{ ref(loan_month_panel) }} AS panel
ASOF LEFT JOIN {{ ref(silver_attributes) }} AS attributes
  ON attributes.Customer_ID = panel.Customer_ID AND panel.snapshot_date >= attributes.snapshot_date
ASOF LEFT JOIN {{ ref(silver_financials) }} AS financials
  ON financials.Customer_ID = panel.Customer_ID AND panel.snapshot_date >= financials.snapshot_date
GROUP BY panel.snapshot_date, occupation, credit_mix

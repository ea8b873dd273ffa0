-- Each borrower's monthly exposure with the features of that month.
WITH borrowers AS (
    SELECT Customer_ID, snapshot_date, count(*) AS loans, count(*) FILTER (dpd > 0) AS late_loans, max(dpd) AS max_dpd,
           coalesce(sum(balance::DOUBLE), 0) AS total_balance, coalesce(sum(due_amt::DOUBLE), 0) AS total_due,
           coalesce(sum(overdue_amt::DOUBLE), 0) AS total_overdue
    FROM {{ ref(loan_month_panel) }}
    WHERE Customer_ID IS NOT NULL
    GROUP BY Customer_ID, snapshot_date
)
SELECT borrowers.*, bureau_score, annual_income, click_sum, annual_income / nullif(click_sum, 0) AS income_per_click,
       CASE WHEN annual_income > 0 THEN 12 * total_due / annual_income END AS due_to_income
FROM borrowers
LEFT JOIN {{ ref(silver_attributes) }} USING (Customer_ID, snapshot_date)
LEFT JOIN {{ ref(silver_financials) }} USING (Customer_ID, snapshot_date)
LEFT JOIN {{ ref(click_sum) }} USING (Customer_ID, snapshot_date)

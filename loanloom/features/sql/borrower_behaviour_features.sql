-- Each borrower month with its loan and click history over the last three and six months.
WITH history AS (
    SELECT Customer_ID, snapshot_date AS dated, snapshot_date AS loan_month, dpd,
           CASE WHEN due_amt IS NOT NULL THEN paid_amt::DOUBLE END AS paid,
           CASE WHEN paid_amt IS NOT NULL THEN due_amt::DOUBLE END AS due
    FROM {{ all_years(loan_month_panel) }}
    UNION ALL BY NAME
    SELECT Customer_ID, snapshot_date AS dated, click_sum FROM {{ all_years(click_sum) }}
), aged AS (
    SELECT *, date_diff('month', dated, snapshot_date) AS age
    FROM (SELECT DISTINCT Customer_ID, snapshot_date FROM {{ ref(loan_month_panel) }})
    JOIN history USING (Customer_ID)
    WHERE dated <= snapshot_date
)
SELECT Customer_ID, snapshot_date,
       (count(DISTINCT loan_month) FILTER (age < 3))::INTEGER AS loan_months_3m,
       (count(DISTINCT loan_month) FILTER (age < 3 AND dpd > 0))::INTEGER AS late_months_3m,
       max(dpd) FILTER (age < 3) AS max_dpd_3m,
       sum(paid) FILTER (age < 3) / nullif(greatest(sum(due) FILTER (age < 3), 0), 0) AS payment_ratio_3m,
       avg(click_sum) FILTER (age < 3) AS click_mean_3m,
       (count(DISTINCT loan_month) FILTER (age < 6))::INTEGER AS loan_months_6m,
       (count(DISTINCT loan_month) FILTER (age < 6 AND dpd > 0))::INTEGER AS late_months_6m,
       max(dpd) FILTER (age < 6) AS max_dpd_6m,
       sum(paid) FILTER (age < 6) / nullif(greatest(sum(due) FILTER (age < 6), 0), 0) AS payment_ratio_6m,
       avg(click_sum) FILTER (age < 6) AS click_mean_6m
FROM aged
GROUP BY Customer_ID, snapshot_date

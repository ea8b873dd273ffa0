-- The book per month and stage.
SELECT *, total_balance / nullif(sum(total_balance) OVER (PARTITION BY snapshot_date), 0) AS balance_share,
       total_paid / nullif(total_due, 0) AS collection_rate
FROM (
    SELECT snapshot_date, stage, count(*) AS loans, count(DISTINCT Customer_ID) AS customers,
           coalesce(sum(balance::DOUBLE), 0) AS total_balance, coalesce(sum(overdue_amt::DOUBLE), 0) AS total_overdue,
           coalesce(sum(due_amt::DOUBLE), 0) AS total_due, coalesce(sum(paid_amt::DOUBLE), 0) AS total_paid
    FROM {{ ref(loan_month_panel) }}
    GROUP BY snapshot_date, stage
)

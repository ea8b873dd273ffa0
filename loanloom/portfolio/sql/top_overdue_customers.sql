-- Each month's twenty largest debtors.
SELECT snapshot_date,
       (row_number() OVER (PARTITION BY snapshot_date ORDER BY total_overdue DESC, Customer_ID))::INTEGER AS place,
       Customer_ID, overdue_loans, total_overdue,
       total_overdue / sum(total_overdue) OVER (PARTITION BY snapshot_date) AS overdue_share
FROM (
    SELECT Customer_ID, snapshot_date, count(*) AS overdue_loans, sum(overdue_amt::DOUBLE) AS total_overdue
    FROM {{ ref(loan_month_panel) }}
    WHERE Customer_ID IS NOT NULL AND overdue_amt > 0
    GROUP BY Customer_ID, snapshot_date
)
QUALIFY place <= 20

-- Whether each loan is 30 days past due at six months on book.
SELECT Customer_ID, snapshot_date, (dpd >= 30)::INTEGER AS label, '30dpd_6mob' AS label_def, loan_id
FROM {{ ref(loan_month_panel) }}
WHERE mob = 6

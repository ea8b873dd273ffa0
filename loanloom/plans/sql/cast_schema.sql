-- Bronze loans with their silver types.
SELECT loan_id, Customer_ID, {{ loan_start(loan_start_date) }} AS loan_start_date, tenure, installment_num,
       {{ float_amount(COLUMNS('_amt$|^balance$')) }}, snapshot_date
FROM {{ ref(bronze_loans) }}

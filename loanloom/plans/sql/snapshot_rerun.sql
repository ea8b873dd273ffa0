-- October from all rows, and the other months from the rows received before 4 October.
SELECT Customer_ID, snapshot_date, label, label_def, click_sum, age, occupation, annual_income, income_per_click
FROM (
    SELECT * FROM {{ ref(gold_feature_store) }} WHERE snapshot_date = DATE '2023-10-01'
    UNION ALL
    SELECT * FROM {{ feature_store_before(TIMESTAMP '2023-10-04') }} WHERE snapshot_date <> DATE '2023-10-01'
)

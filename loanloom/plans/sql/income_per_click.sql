-- The ratio of income to online activity, with its inputs.
SELECT Customer_ID, snapshot_date, annual_income, click_sum, income_per_click FROM {{ ref(gold_feature_store) }}

-- The feature store before any feature is derived.
SELECT * EXCLUDE (click_sum, income_per_click) FROM {{ ref(gold_feature_store) }}

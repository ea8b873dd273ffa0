-- The feature store rows that deliveries from 4 November on add or change.
WITH earlier AS (SELECT * FROM {{ feature_store_before(TIMESTAMP '2023-11-04') }}),
     changed AS (SELECT * FROM {{ ref(gold_feature_store) }} EXCEPT SELECT * FROM earlier)
SELECT changed.Customer_ID, changed.snapshot_date,
       CASE WHEN earlier.snapshot_date IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind,
       earlier.label AS old_label, changed.label AS new_label,
       earlier.click_sum AS old_click_sum, changed.click_sum AS new_click_sum,
       earlier.income_per_click AS old_income_per_click, changed.income_per_click AS new_income_per_click
FROM changed
LEFT JOIN earlier
  ON earlier.Customer_ID IS NOT DISTINCT FROM changed.Customer_ID AND earlier.snapshot_date = changed.snapshot_date

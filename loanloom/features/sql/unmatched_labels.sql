-- The labels without a row in each feature table, and why.
WITH asked AS (
    SELECT Customer_ID, snapshot_date, {{ cleaned_text(Customer_ID) }} AS cleaned,
           unnest(['silver_clickstream', 'silver_attributes', 'silver_financials']) AS table_name
    FROM {{ ref(label_spine) }}
), unmatched AS (
    SELECT * FROM asked ANTI JOIN {{ ref(mart_keys) }} USING (table_name, Customer_ID, snapshot_date)
)
SELECT unmatched.Customer_ID, unmatched.snapshot_date, unmatched.table_name,
       CASE WHEN cleaned IS NULL THEN 'no_id'
            WHEN bool_or(known.snapshot_date = unmatched.snapshot_date) THEN 'dirty_id'
            WHEN count(known.snapshot_date) > 0 THEN 'other_month'
            ELSE 'unknown_customer'
       END AS reason,
       max(known.snapshot_date) FILTER (known.snapshot_date < unmatched.snapshot_date) AS last_feature_date
FROM unmatched
LEFT JOIN {{ ref(mart_keys) }} AS known ON known.table_name = unmatched.table_name AND known.Customer_ID = cleaned
GROUP BY unmatched.Customer_ID, unmatched.snapshot_date, unmatched.table_name, cleaned

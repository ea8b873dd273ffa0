-- The inventory of a fully built mart.
SELECT table_name, snapshot_date,
       CASE WHEN table_name = 'gold_feature_store' AND count(keys.table_name) = 0 THEN 'skipped' ELSE 'built' END
           AS status,
       count(keys.table_name) AS row_count,
       count(DISTINCT Customer_ID) AS customers
FROM {{ ref(table_months) }}
LEFT JOIN {{ ref(mart_keys) }} AS keys USING (table_name, snapshot_date)
GROUP BY table_name, snapshot_date

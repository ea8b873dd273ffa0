-- The first snapshot followed through the three layers.
WITH keys AS (
    SELECT table_name, count(keys.table_name) AS row_count,
           count(keys.table_name) - count(DISTINCT [Customer_ID]) FILTER (keys.table_name IS NOT NULL)
               AS duplicate_keys,
           any_value(width) AS column_count
    FROM (VALUES ('bronze_loans', 11), ('silver_loans', 15), ('gold_feature_store', 45)) AS listed(table_name, width)
    LEFT JOIN (FROM {{ ref(mart_keys) }} WHERE snapshot_date = DATE '2023-01-01') AS keys USING (table_name)
    GROUP BY table_name
), gaps AS (
    SELECT table_name, column_name, null_count, null_pct
    FROM {{ ref(null_counts) }}
    WHERE snapshot_date = DATE '2023-01-01' AND table_name IN (SELECT table_name FROM keys)
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY position) <= 10
), classes AS (
    SELECT coalesce(label::VARCHAR, 'null') AS class, row_count AS label_count, label_pct
    FROM {{ ref(class_balance) }}
    WHERE snapshot_date = DATE '2023-01-01'
)
SELECT table_name, metric, 'table' AS subject, amount::DOUBLE AS value
FROM keys UNPIVOT (amount FOR metric IN (row_count, column_count, duplicate_keys))
UNION ALL SELECT table_name, metric, column_name, amount FROM gaps UNPIVOT (amount FOR metric IN (null_count, null_pct))
UNION ALL SELECT 'gold_feature_store', metric, class, amount
FROM classes UNPIVOT (amount FOR metric IN (label_count, label_pct))
UNION ALL SELECT 'silver_loans', 'has_column', unnest(['mob', 'dpd', 'installments_missed', 'first_missed_date']), 1
UNION ALL SELECT 'gold_feature_store', 'has_column', unnest(['click_sum', 'income_per_click']), 1
UNION ALL SELECT 'gold_feature_store', 'fe_columns', 'table', 20

-- Customers per month and combination of tables that have them.
WITH keys AS (
    SELECT snapshot_date,
           bool_or(table_name = 'gold_feature_store') AS has_label,
           bool_or(table_name = 'silver_clickstream') AS has_clickstream,
           bool_or(table_name = 'silver_attributes') AS has_attributes,
           bool_or(table_name = 'silver_financials') AS has_financials
    FROM {{ ref(mart_keys) }}
    WHERE Customer_ID IS NOT NULL AND table_name NOT LIKE 'bronze%' AND table_name <> 'silver_loans'
    GROUP BY Customer_ID, snapshot_date
)
SELECT *, customers / sum(customers) OVER (PARTITION BY snapshot_date) AS share
FROM (SELECT *, count(*) AS customers FROM keys GROUP BY ALL)

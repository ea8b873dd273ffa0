-- The key of every row of the nine tables.
SELECT 'bronze_loans' AS table_name, Customer_ID, snapshot_date FROM {{ ref(bronze_loans) }}
UNION ALL SELECT 'bronze_clickstream', Customer_ID, snapshot_date FROM {{ ref(bronze_clickstream) }}
UNION ALL SELECT 'bronze_attributes', Customer_ID, snapshot_date FROM {{ ref(bronze_attributes) }}
UNION ALL SELECT 'bronze_financials', Customer_ID, snapshot_date FROM {{ ref(bronze_financials) }}
UNION ALL SELECT 'silver_loans', Customer_ID, snapshot_date FROM {{ ref(silver_loans) }}
UNION ALL SELECT 'silver_clickstream', Customer_ID, snapshot_date FROM {{ ref(silver_clickstream) }}
UNION ALL SELECT 'silver_attributes', Customer_ID, snapshot_date FROM {{ ref(silver_attributes) }}
UNION ALL SELECT 'silver_financials', Customer_ID, snapshot_date FROM {{ ref(silver_financials) }}
UNION ALL SELECT 'gold_feature_store', Customer_ID, snapshot_date FROM {{ ref(label_spine) }}

-- Every row of the nine tables, as a map from column name to text.
SELECT 'bronze_loans' AS table_name, snapshot_date, whole::MAP(VARCHAR, VARCHAR) AS cells
FROM {{ ref(bronze_loans) }} AS whole
UNION ALL SELECT 'bronze_clickstream', snapshot_date, whole::MAP(VARCHAR, VARCHAR)
FROM {{ ref(bronze_clickstream) }} AS whole
UNION ALL SELECT 'bronze_attributes', snapshot_date, whole::MAP(VARCHAR, VARCHAR)
FROM {{ ref(bronze_attributes) }} AS whole
UNION ALL SELECT 'bronze_financials', snapshot_date, whole::MAP(VARCHAR, VARCHAR)
FROM {{ ref(bronze_financials) }} AS whole
UNION ALL SELECT 'silver_loans', snapshot_date, whole::MAP(VARCHAR, VARCHAR)
FROM {{ ref(silver_loans) }} AS whole
UNION ALL SELECT 'silver_clickstream', snapshot_date, whole::MAP(VARCHAR, VARCHAR)
FROM {{ ref(silver_clickstream) }} AS whole
UNION ALL SELECT 'silver_attributes', snapshot_date, whole::MAP(VARCHAR, VARCHAR)
FROM {{ ref(silver_attributes) }} AS whole
UNION ALL SELECT 'silver_financials', snapshot_date, whole::MAP(VARCHAR, VARCHAR)
FROM {{ ref(silver_financials) }} AS whole
UNION ALL SELECT 'gold_feature_store', snapshot_date, whole::MAP(VARCHAR, VARCHAR)
FROM {{ ref(gold_feature_store) }} AS whole

-- Repeated ids and rows per bronze table and month.
WITH keys AS (
    SELECT 'bronze_loans' AS table_name, snapshot_date, count(*) AS key_rows, count(DISTINCT whole) AS versions
    FROM {{ ref(bronze_loans) }} AS whole GROUP BY snapshot_date, Customer_ID
    UNION ALL SELECT 'bronze_clickstream', snapshot_date, count(*), count(DISTINCT whole)
    FROM {{ ref(bronze_clickstream) }} AS whole GROUP BY snapshot_date, Customer_ID
    UNION ALL SELECT 'bronze_attributes', snapshot_date, count(*), count(DISTINCT whole)
    FROM {{ ref(bronze_attributes) }} AS whole GROUP BY snapshot_date, Customer_ID
    UNION ALL SELECT 'bronze_financials', snapshot_date, count(*), count(DISTINCT whole)
    FROM {{ ref(bronze_financials) }} AS whole GROUP BY snapshot_date, Customer_ID
)
SELECT table_name, snapshot_date, sum(key_rows)::BIGINT AS row_count, row_count - count(*) AS duplicate_keys,
       row_count - sum(versions)::BIGINT AS duplicate_rows, max(key_rows) AS largest_key_rows
FROM keys
GROUP BY table_name, snapshot_date

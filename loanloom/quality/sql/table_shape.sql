-- Rows and columns per table.
SELECT table_name, count(*) AS row_count, max(cardinality(cells))::INTEGER AS column_count
FROM {{ ref(mart_records) }}
GROUP BY table_name

-- One cleaned clickstream row per customer and month.
SELECT DISTINCT ON (Customer_ID, snapshot_date) * FROM {{ ref(cleaned_clickstream) }} ORDER BY ALL NULLS LAST

-- One uncleaned attributes row per customer and month.
SELECT DISTINCT ON (Customer_ID, snapshot_date) * FROM {{ ref(bronze_attributes) }} ORDER BY ALL NULLS LAST

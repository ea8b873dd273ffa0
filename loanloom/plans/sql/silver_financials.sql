-- One cleaned financials row per customer and month.
SELECT DISTINCT ON (Customer_ID, snapshot_date) * FROM {{ ref(cleaned_financials) }} ORDER BY ALL NULLS LAST

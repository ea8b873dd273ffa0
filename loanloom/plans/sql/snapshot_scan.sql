-- The first snapshot of the financials feed.
SELECT * FROM {{ ref(bronze_financials) }} WHERE snapshot_date = DATE '2023-01-01'

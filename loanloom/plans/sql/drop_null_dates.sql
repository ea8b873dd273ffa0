-- The financials rows whose date parses.
SELECT *
FROM (
    SELECT customer_id AS Customer_ID,
           * EXCLUDE (customer_id, received_at) REPLACE ({{ feed_date(snapshot_date) }} AS snapshot_date)
    FROM feature_financials
)
WHERE snapshot_date IS NOT NULL

-- Loan rows dated on a default month, with their other values as sent.
SELECT loan_id, customer_id AS Customer_ID, * EXCLUDE (loan_id, customer_id, received_at)
FROM (SELECT * REPLACE ({{ feed_date(snapshot_date) }} AS snapshot_date) FROM loan_daily)
WHERE {{ is_snapshot(snapshot_date) }}

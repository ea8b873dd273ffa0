-- The attributes feed's monthly snapshots.
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM (
    SELECT customer_id AS Customer_ID,
           * EXCLUDE (customer_id, received_at) REPLACE ({{ feed_date(snapshot_date) }} AS snapshot_date)
    FROM feature_attributes
)
WHERE {{ is_snapshot(snapshot_date) }}

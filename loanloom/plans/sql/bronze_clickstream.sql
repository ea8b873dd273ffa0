-- The clickstream feed's monthly snapshots.
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM (SELECT * REPLACE ({{ feed_date(snapshot_date) }} AS snapshot_date) FROM {{ ref(canonical_id_column) }})
WHERE {{ is_snapshot(snapshot_date) }}

-- The financials feed's monthly snapshots.
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM {{ ref(drop_null_dates) }}
WHERE {{ is_snapshot(snapshot_date) }}

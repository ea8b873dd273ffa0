-- One label per customer and default month.
SELECT DISTINCT ON (Customer_ID, snapshot_date) *
FROM {{ ref(label_scan) }}
WHERE {{ is_snapshot(snapshot_date) }}
ORDER BY ALL NULLS LAST

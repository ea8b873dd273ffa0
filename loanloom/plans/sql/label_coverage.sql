-- The default months that have labels, and those that don't.
SELECT snapshot_date,
       CASE WHEN count(received_at) > 0 THEN 'built' ELSE 'skipped' END AS status,
       count(received_at) AS label_rows
FROM {{ ref(default_months) }}
LEFT JOIN label_store USING (snapshot_date)
GROUP BY snapshot_date

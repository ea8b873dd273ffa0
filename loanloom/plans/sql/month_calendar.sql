-- The month starts that the labels span.
SELECT unnest(generate_series(
           date_trunc('month', min(snapshot_date)), max(snapshot_date)::TIMESTAMP, INTERVAL 1 MONTH))::DATE
       AS snapshot_date
FROM label_store

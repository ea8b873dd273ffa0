-- Rows per table and month.
SELECT table_name, snapshot_date, row_count FROM {{ ref(backfill) }}

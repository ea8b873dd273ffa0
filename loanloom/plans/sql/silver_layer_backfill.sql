-- Rows loaded, removed and saved per silver table and month.
SELECT silver.table_name, silver.snapshot_date, bronze.row_count AS rows_loaded,
       bronze.row_count - silver.row_count AS duplicates_removed, silver.row_count AS rows_saved
FROM {{ ref(backfill) }} AS silver
JOIN {{ ref(backfill) }} AS bronze
  ON bronze.table_name = replace(silver.table_name, 'silver', 'bronze') AND bronze.snapshot_date = silver.snapshot_date
WHERE silver.table_name LIKE 'silver%'

-- Rows read and written per month of the feature store.
WITH stored AS (
    SELECT snapshot_date,
           max(row_count) FILTER (table_name = 'silver_clickstream') AS clickstream_rows,
           max(row_count) FILTER (table_name = 'silver_attributes') AS attribute_rows,
           max(row_count) FILTER (table_name = 'silver_financials') AS financial_rows,
           max(row_count) FILTER (table_name = 'gold_feature_store') AS rows_saved
    FROM {{ ref(backfill) }}
    GROUP BY snapshot_date
)
SELECT snapshot_date, status, label_rows, clickstream_rows, attribute_rows, financial_rows,
       label_rows - rows_saved AS duplicates_removed, rows_saved
FROM {{ ref(label_coverage) }}
JOIN stored USING (snapshot_date)

-- The months that each input spans.
WITH months AS (
    SELECT source_table,
           unnest(generate_series(date_trunc('month', min(dated)), max(dated)::TIMESTAMP, INTERVAL 1 MONTH))::DATE
               AS snapshot_date
    FROM {{ ref(input_dates) }}
    GROUP BY source_table
)
SELECT months.source_table, snapshot_date,
       count(*) FILTER (dated = snapshot_date) AS snapshot_rows,
       count(*) FILTER (dated > snapshot_date) AS mid_month_rows,
       CASE WHEN snapshot_rows > 0 THEN 'present' ELSE 'missing' END AS status
FROM months
LEFT JOIN {{ ref(input_dates) }} AS dates
  ON dates.source_table = months.source_table AND date_trunc('month', dated) = snapshot_date
GROUP BY months.source_table, snapshot_date

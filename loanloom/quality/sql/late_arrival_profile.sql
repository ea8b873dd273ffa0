-- The delays of each input's snapshots.
SELECT source_table, snapshot_date, row_count, late_rows,
       delays[(row_count + 1) // 2] AS median_days,
       delays[(99 * row_count + 99) // 100] AS p99_days,
       delays[row_count] AS max_days
FROM (
    SELECT source_table, dated AS snapshot_date, count(*) AS row_count, count(*) FILTER (delay > 3) AS late_rows,
           list(delay ORDER BY delay) AS delays
    FROM (SELECT *, (received_at::DATE - dated)::INTEGER AS delay FROM {{ ref(input_dates) }})
    WHERE {{ is_snapshot(dated) }}
    GROUP BY source_table, dated
)

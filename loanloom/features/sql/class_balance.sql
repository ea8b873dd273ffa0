-- Rows and percentage per label, by month and overall.
SELECT snapshot_date, label, row_count,
       ((100000 * row_count // sum(row_count) OVER (PARTITION BY snapshot_date) + 5) // 10) / 100 AS label_pct
FROM (
    SELECT snapshot_date, label, count(*) AS row_count
    FROM {{ ref(label_spine) }}
    GROUP BY GROUPING SETS ((snapshot_date, label), (label))
)

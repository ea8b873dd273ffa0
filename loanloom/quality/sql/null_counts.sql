-- The columns with nulls in each table and month.
SELECT table_name, snapshot_date, column_name, position,
       count(*) - count(cell) AS null_count,
       count(*) AS row_count,
       ((100000 * null_count // row_count + 5) // 10) / 100 AS null_pct
FROM (
    SELECT table_name, snapshot_date, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS cell,
           generate_subscripts(map_keys(cells), 1)::INTEGER AS position
    FROM {{ ref(mart_records) }}
)
GROUP BY table_name, snapshot_date, column_name, position
HAVING null_count > 0

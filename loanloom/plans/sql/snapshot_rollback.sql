-- Stored loan rows before and after the last two months lose their deliveries from 20 November on.
SELECT unnest(['bronze_loans', 'silver_loans']) AS table_name, *
FROM (
    SELECT snapshot_date,
           snapshot_date >= DATE '2023-11-01' AS requested,
           count(received_at) AS rows_before,
           count(received_at) FILTER (snapshot_date < DATE '2023-11-01' OR received_at < TIMESTAMP '2023-11-20')
               AS rows_after
    FROM {{ ref(default_months) }}
    LEFT JOIN (SELECT {{ feed_date(snapshot_date) }} AS snapshot_date, received_at FROM loan_daily)
        USING (snapshot_date)
    GROUP BY snapshot_date
)

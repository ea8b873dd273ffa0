-- The information value of each double feature's deciles.
SELECT feature, count(*) AS bins, coalesce(sum(row_count) FILTER (decile = 0), 0) / sum(row_count) AS null_share,
       sum((bad - good) * ln(bad / good)) AS information_value
FROM (
    SELECT *,
           (2 * positives + 1) / sum(2 * positives + 1) OVER deciles AS bad,
           (2 * (row_count - positives) + 1) / sum(2 * (row_count - positives) + 1) OVER deciles AS good
    FROM {{ ref(label_rate_by_decile) }}
    WINDOW deciles AS (PARTITION BY feature)
)
GROUP BY feature

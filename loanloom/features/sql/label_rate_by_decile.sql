-- The default rate per decile of each double feature.
WITH ranked AS (
    SELECT feature, label, number,
           CASE WHEN number IS NULL THEN 0
                ELSE 1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY number NULLS LAST) - 1)
                     // count(number) OVER (PARTITION BY feature)
           END::INTEGER AS decile
    FROM {{ ref(numeric_features) }}
    UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (label, bank_accounts))))
    WHERE label IN (0, 1)
)
SELECT feature, decile, count(*) AS row_count, count(*) FILTER (label = 1) AS positives,
       positives / row_count AS positive_rate, min(number) AS min_value, max(number) AS max_value
FROM ranked
GROUP BY feature, decile

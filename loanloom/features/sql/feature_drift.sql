-- The population stability index of each clickstream measure against January.
WITH cells AS (
    SELECT feature, snapshot_date, number FROM {{ ref(silver_clickstream) }}
    UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS('^fe_')))
), baselines AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS cuts
    FROM (
        SELECT feature, list(number ORDER BY number) AS sorted
        FROM cells
        WHERE snapshot_date = DATE '2023-01-01' AND number IS NOT NULL
        GROUP BY feature
    )
), binned AS (
    SELECT feature, snapshot_date,
           CASE WHEN number IS NULL THEN 10 ELSE len(list_filter(cuts, lambda cut: cut < number)) END AS own_bin,
           unnest(range(11)) AS bin
    FROM cells
    JOIN baselines USING (feature)
), shares AS (
    SELECT feature, snapshot_date, bin, count(*) AS row_count,
           (count(*) FILTER (own_bin = bin) + 0.5::DOUBLE) / (count(*) + 5.5::DOUBLE) AS part
    FROM binned
    GROUP BY feature, snapshot_date, bin
)
SELECT feature, later.snapshot_date, later.row_count, sum((later.part - base.part) * ln(later.part / base.part)) AS psi
FROM shares AS later
JOIN shares AS base USING (feature, bin)
WHERE base.snapshot_date = DATE '2023-01-01' AND later.snapshot_date > base.snapshot_date
GROUP BY feature, later.snapshot_date, later.row_count

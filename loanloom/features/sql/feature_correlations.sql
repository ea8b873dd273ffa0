-- Pearson correlations over the rows where both columns are present.
WITH firsts AS (
    SELECT cells, unnest(cells) AS a, generate_subscripts(cells, 1) AS position
    FROM (SELECT map_entries(whole::MAP(VARCHAR, DOUBLE)) AS cells FROM {{ ref(numeric_features) }} AS whole)
), pairs AS (
    SELECT a.key AS column_a, b.key AS column_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM (SELECT a, unnest(cells[position + 1:]) AS b FROM firsts)
)
SELECT column_a, column_b, count(x) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY column_a, column_b

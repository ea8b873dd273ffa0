-- Numbers more than three interquartile ranges outside their column's quartiles.
WITH cells AS (
    SELECT column_name, Customer_ID, snapshot_date, number FROM {{ ref(silver_attributes) }}
    UNPIVOT (number FOR column_name IN (age, dependant_count, bureau_score))
    UNION ALL
    SELECT column_name, Customer_ID, snapshot_date, number FROM {{ ref(silver_financials) }}
    UNPIVOT (number FOR column_name IN (COLUMNS('(income|expense|balance|limit|ratio|rate|count)$')))
), quartiles AS (
    SELECT column_name,
           list(number ORDER BY number)[(count(*) + 3) // 4] AS q1,
           list(number ORDER BY number)[(3 * count(*) + 3) // 4] AS q3
    FROM cells
    GROUP BY column_name
)
SELECT column_name, Customer_ID, snapshot_date, number AS value,
       q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
FROM cells
JOIN quartiles USING (column_name)
WHERE number < low_fence OR number > high_fence

-- The feature keys whose cleaned rows disagree.
WITH versions AS (
    SELECT 'silver_clickstream' AS table_name, Customer_ID, snapshot_date, whole::MAP(VARCHAR, VARCHAR) AS cells
    FROM {{ ref(cleaned_clickstream) }} AS whole
    UNION ALL SELECT 'silver_attributes', Customer_ID, snapshot_date, whole::MAP(VARCHAR, VARCHAR)
    FROM {{ ref(cleaned_attributes) }} AS whole
    UNION ALL SELECT 'silver_financials', Customer_ID, snapshot_date, whole::MAP(VARCHAR, VARCHAR)
    FROM {{ ref(cleaned_financials) }} AS whole
), keys AS (
    SELECT table_name, Customer_ID, snapshot_date, count(*) AS row_count, list(DISTINCT cells) AS variants
    FROM versions
    GROUP BY ALL
)
SELECT table_name, Customer_ID, snapshot_date, row_count, len(variants) AS versions,
       list_filter(map_keys(variants[1]), lambda name:
           list_bool_or(list_transform(variants, lambda other: other[name] IS DISTINCT FROM variants[1][name])))
           AS differing_columns
FROM keys
WHERE len(variants) > 1

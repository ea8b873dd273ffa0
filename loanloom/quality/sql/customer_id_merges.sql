-- The cleaned ids that have several raw spellings.
SELECT cleaned AS Customer_ID, list_sort(list(DISTINCT raw)) AS spellings, count(*) AS row_count,
       count(*) FILTER (raw <> cleaned) AS changed_rows
FROM (
    SELECT Customer_ID AS raw, {{ cleaned_text(Customer_ID) }} AS cleaned
    FROM {{ ref(mart_keys) }}
    WHERE table_name IN ('bronze_clickstream', 'bronze_attributes', 'bronze_financials')
)
WHERE cleaned IS NOT NULL
GROUP BY cleaned
HAVING count(DISTINCT raw) > 1

-- The standard name and role of every header.
WITH ranked AS (
    SELECT *,
           CASE WHEN header = 'Customer_ID' THEN 0
                WHEN feed <> 'attributes' THEN CASE WHEN replace(lower(header), '_', '') = 'customerid' THEN 1 END
                WHEN lower(header) = 'customer_id' THEN 1
                WHEN header = 'CustomerId' THEN 2
                WHEN header = 'customerId' THEN 3
           END AS id_rank,
           list_position(['snapshot_date', 'Snapshot_Date', 'date', 'Date'], header) AS date_rank
    FROM {{ ref(csv_headers) }}
    WHERE feed IN ('clickstream', 'attributes', 'financials')
), chosen AS (
    SELECT *,
           id_rank IS NOT NULL AND row_number() OVER (PARTITION BY file_id ORDER BY id_rank, position) = 1 AS is_id,
           date_rank IS NOT NULL AND row_number() OVER (PARTITION BY file_id ORDER BY date_rank, position) = 1
               AS is_date
    FROM ranked
)
SELECT file_id, position, header,
       CASE WHEN is_id THEN 'Customer_ID' WHEN is_date THEN 'snapshot_date' ELSE header END AS column_name,
       CASE WHEN is_id OR is_date THEN 'key'
            WHEN feed = 'clickstream' AND starts_with(header, 'fe_') THEN 'number'
            WHEN feed = 'attributes' AND regexp_matches(lower(header), '(age|num|count|score)$') THEN 'number'
            WHEN feed = 'financials' AND regexp_matches(
                lower(header), '(amount|amt|income|expense|spend|balance|ratio|rate|limit|num|count|score)$')
                THEN 'number'
            ELSE 'other'
       END AS role
FROM chosen

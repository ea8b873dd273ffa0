-- The narrowest type that fits all values of each column.
WITH cells AS (
    SELECT file_id, position, header, fields[position] AS cell,
           regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole,
           try_strptime(cell[:10], '%Y-%m-%d') IS NOT NULL AND cell NOT LIKE '0000%' AS is_real_day
    FROM {{ ref(csv_headers) }}
    LEFT JOIN {{ ref(csv_records) }} USING (file_id)
)
SELECT file_id, position, header,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count_if(is_whole AND try_cast(cell AS INTEGER) IS NOT NULL) THEN 'int'
           WHEN count_if(is_whole AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
           WHEN count({{ decimal_text(cell) }}) THEN 'double'
           WHEN count_if(is_real_day AND regexp_full_match(cell, '\d{4}-\d\d-\d\d')) THEN 'date'
           WHEN count_if(is_real_day AND regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'))
               THEN 'timestamp'
           WHEN count_if(lower(cell) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string'
       END AS inferred_type,
       count(cell) AS value_count
FROM cells
GROUP BY file_id, position, header

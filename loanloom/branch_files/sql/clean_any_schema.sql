-- The cleaned cells of all records that are dated on a default month.
WITH keys AS (
    SELECT file_id,
           max(position) FILTER (column_name = 'Customer_ID') AS id_position,
           max(position) FILTER (column_name = 'snapshot_date') AS date_position
    FROM {{ ref(conform_headers) }}
    WHERE role = 'key'
    GROUP BY file_id
    HAVING count(*) = 2
), records AS (
    SELECT file_id, record_no, fields,
           {{ cleaned_text(fields[id_position]) }} AS Customer_ID,
           {{ feed_date(fields[date_position]) }} AS snapshot_date
    FROM {{ ref(csv_records) }}
    JOIN keys USING (file_id)
)
SELECT file_id, record_no, position, Customer_ID, snapshot_date, column_name,
       CASE WHEN role = 'other' THEN {{ cleaned_text(fields[position]) }} END AS text_value,
       CASE WHEN role = 'number' THEN {{ double_value(fields[position]) }} END AS number_value
FROM records
JOIN {{ ref(conform_headers) }} USING (file_id)
WHERE role <> 'key' AND {{ is_snapshot(snapshot_date) }}

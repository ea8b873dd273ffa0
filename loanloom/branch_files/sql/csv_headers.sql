-- The columns of every file with a sound header.
SELECT file_id, feed, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS header
FROM {{ ref(csv_lines) }}
WHERE record_no = 0

-- The non-empty lines of every file, numbered from 0, with their fields unless badly quoted.
WITH files AS (
    SELECT file_id, feed,
           list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
               lambda line: line <> '') AS lines
    FROM feed_files
), numbered AS (
    SELECT file_id, feed, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INTEGER AS record_no FROM files
)
SELECT file_id, feed, record_no,
       CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN list_transform(
           regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)', 1),
           lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ''))
       END AS fields
FROM numbered

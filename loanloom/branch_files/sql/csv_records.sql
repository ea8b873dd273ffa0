-- Every record, fitted to its header's width.
SELECT file_id, record.record_no,
       CASE WHEN record.fields IS NULL THEN 'broken'
            WHEN len(record.fields) = len(head.fields) THEN 'ok'
            WHEN len(record.fields) < len(head.fields) THEN 'short'
            ELSE 'long'
       END AS status,
       list_resize(record.fields, len(head.fields)) AS fields
FROM {{ ref(csv_lines) }} AS record
JOIN {{ ref(csv_lines) }} AS head USING (file_id)
WHERE head.record_no = 0 AND head.fields IS NOT NULL AND record.record_no > 0

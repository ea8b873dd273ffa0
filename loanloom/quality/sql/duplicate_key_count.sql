-- Rows minus distinct keys per bronze table.
SELECT table_name, coalesce(sum(duplicate_keys), 0)::BIGINT AS duplicate_keys
FROM {{ ref(table_months) }}
LEFT JOIN {{ ref(duplicate_key_profile) }} USING (table_name, snapshot_date)
WHERE table_name LIKE 'bronze%'
GROUP BY table_name

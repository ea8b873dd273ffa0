-- The feed rows that aren't dated the first of a month.
SELECT source_table, customer_id AS raw_customer_id, raw_date AS raw_snapshot_date, parsed_date,
       CASE WHEN coalesce(raw_date, '') = '' THEN 'missing_date'
            WHEN parsed_date IS NULL THEN 'unparsed_date'
            ELSE 'mid_month'
       END AS reason,
       received_at
FROM {{ ref(feed_keys) }}
WHERE parsed_date IS NULL OR day(parsed_date) <> 1

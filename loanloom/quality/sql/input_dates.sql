-- The date and delivery time of every row of the feeds and the label store.
SELECT source_table, parsed_date AS dated, received_at FROM {{ ref(feed_keys) }}
UNION ALL SELECT 'label_store', snapshot_date, received_at FROM label_store

-- The label store with its standard key names.
SELECT customer_id AS Customer_ID, * EXCLUDE (customer_id, received_at) FROM label_store

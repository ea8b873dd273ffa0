-- The key, label and definition of every supplied label.
SELECT customer_id AS Customer_ID, snapshot_date, label, label_def FROM label_store

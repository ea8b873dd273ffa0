-- The attributes feed with its keys named and typed by the silver rules.
SELECT customer_id AS Customer_ID,
       * EXCLUDE (customer_id, received_at) REPLACE ({{ year_first_date(snapshot_date) }} AS snapshot_date)
FROM feature_attributes

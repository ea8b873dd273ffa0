-- The id, date text, parsed date and delivery time of every row of the four feeds.
SELECT *, {{ feed_date(raw_date) }} AS parsed_date
FROM (
    SELECT 'loan_daily' AS source_table, customer_id, snapshot_date AS raw_date, received_at FROM loan_daily
    UNION ALL SELECT 'feature_clickstream', customerid, snapshot_date, received_at FROM feature_clickstream
    UNION ALL SELECT 'feature_attributes', customer_id, snapshot_date, received_at FROM feature_attributes
    UNION ALL SELECT 'feature_financials', customer_id, snapshot_date, received_at FROM feature_financials
)

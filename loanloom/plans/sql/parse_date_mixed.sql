-- Every loan row's date as bronze reads it.
SELECT customer_id AS Customer_ID, snapshot_date, {{ feed_date(snapshot_date) }} AS parsed_date FROM loan_daily

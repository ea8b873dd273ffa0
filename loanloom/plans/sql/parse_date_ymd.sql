-- Every loan row's date as silver would read it.
SELECT customer_id AS Customer_ID, snapshot_date, {{ year_first_date(snapshot_date) }} AS parsed_date FROM loan_daily

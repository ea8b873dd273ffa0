-- Expression: the snapshot date so many months earlier, if that is a positive number and not before year 1.
CASE WHEN $value BETWEEN 1 AND date_diff('month', DATE '0001-01-01', snapshot_date)
     THEN (snapshot_date - to_months($value))::DATE
END

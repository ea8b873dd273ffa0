-- The twelve snapshots of the default range.
SELECT make_date(2023, month, 1) AS snapshot_date FROM range(1, 13) AS months(month)

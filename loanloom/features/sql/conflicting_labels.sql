-- Customer months with two or more different labels.
SELECT customer_id AS Customer_ID, snapshot_date, count(*) AS row_count, count(*) FILTER (label = 1) AS positives,
       count(DISTINCT loan_id) AS loans, count(DISTINCT label_def) AS definitions, min(label) AS kept_label
FROM label_store
WHERE {{ is_snapshot(snapshot_date) }}
GROUP BY customer_id, snapshot_date
HAVING count(DISTINCT label) > 1

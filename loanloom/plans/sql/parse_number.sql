-- The numeric financial columns as doubles.
SELECT Customer_ID, snapshot_date, {{ double_value(COLUMNS(* EXCLUDE (Customer_ID, snapshot_date))) }}
FROM {{ ref(select_by_rule) }}

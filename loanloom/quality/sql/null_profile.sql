-- The columns with nulls in each silver and gold table and month.
SELECT * FROM {{ ref(null_counts) }} WHERE table_name NOT LIKE 'bronze%'

-- Feature store rows per label.
SELECT label, count(*) AS row_count FROM {{ ref(label_spine) }} GROUP BY label

-- Rows and default rate per value of each categorical feature.
SELECT feature, category, count(*) AS row_count, count(*) FILTER (label IN (0, 1)) AS labelled_rows,
       count(*) FILTER (label = 1) AS positives, positives / nullif(labelled_rows, 0) AS positive_rate
FROM {{ ref(gold_feature_store) }}
UNPIVOT INCLUDE NULLS (category FOR feature IN (label_def, occupation, credit_mix, payment_behaviour))
GROUP BY feature, category

-- Expression: the feature store over the rows received before a moment, as a subquery.
(
    WITH label_store AS (FROM main.label_store WHERE received_at < $value),
         feature_clickstream AS (FROM main.feature_clickstream WHERE received_at < $value),
         feature_attributes AS (FROM main.feature_attributes WHERE received_at < $value),
         feature_financials AS (FROM main.feature_financials WHERE received_at < $value)
    SELECT * FROM {{ subquery(gold_feature_store) }}
)

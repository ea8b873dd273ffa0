-- Every one of the nine tables with every default month.
SELECT unnest([
           'bronze_loans', 'bronze_clickstream', 'bronze_attributes', 'bronze_financials',
           'silver_loans', 'silver_clickstream', 'silver_attributes', 'silver_financials',
           'gold_feature_store'
       ]) AS table_name,
       snapshot_date
FROM {{ ref(default_months) }}

-- Clickstream snapshots after cleaning, before deduplication.
SELECT {{ cleaned_text(Customer_ID) }} AS Customer_ID, snapshot_date, {{ double_value(COLUMNS('^fe_')) }}
FROM {{ ref(bronze_clickstream) }}

-- Attribute snapshots after cleaning, before deduplication.
SELECT {{ cleaned_text(Customer_ID) }} AS Customer_ID,
       snapshot_date,
       {{ cleaned_text(full_name) }} AS full_name,
       {{ double_value(age) }} AS age,
       {{ cleaned_text(COLUMNS('_ref$|^occupation$')) }},
       {{ double_value(COLUMNS('_count$|_score$')) }},
       {{ cleaned_text(remarks) }} AS remarks
FROM {{ ref(bronze_attributes) }}

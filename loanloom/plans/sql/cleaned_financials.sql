-- Financial snapshots after cleaning, before deduplication.
SELECT {{ cleaned_text(Customer_ID) }} AS Customer_ID,
       snapshot_date,
       {{ double_value(COLUMNS('(income|expense|balance|limit|ratio|rate|count)$')) }},
       bank_accounts,
       {{ cleaned_text(COLUMNS('total_debt|credit_mix|payment_behaviour')) }}
FROM {{ ref(bronze_financials) }}

-- The silver rules applied straight to the financials feed.
SELECT DISTINCT ON (Customer_ID, snapshot_date) *
FROM (
    SELECT {{ cleaned_text(customer_id) }} AS Customer_ID,
           {{ year_first_date(snapshot_date) }} AS snapshot_date,
           {{ double_value(COLUMNS('(income|expense|balance|limit|ratio|rate|count)$')) }},
           bank_accounts,
           {{ cleaned_text(COLUMNS('total_debt|credit_mix|payment_behaviour')) }}
    FROM feature_financials
)
ORDER BY ALL NULLS LAST

-- The bronze texts that silver turns into null.
WITH cells AS (
    SELECT 'bronze_loans' AS table_name, column_name, raw FROM {{ ref(bronze_loans) }}
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (tenure, installment_num, snapshot_date))))
    UNION ALL
    SELECT 'bronze_clickstream', column_name, raw FROM {{ ref(bronze_clickstream) }}
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (Customer_ID, fe_17, fe_18, fe_19, fe_20))
    UNION ALL
    SELECT 'bronze_attributes', column_name, raw FROM {{ ref(bronze_attributes) }}
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (dependant_count, snapshot_date))))
    UNION ALL
    SELECT 'bronze_financials', column_name, raw FROM {{ ref(bronze_financials) }}
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        COLUMNS(* EXCLUDE (late_payment_count, bank_accounts, snapshot_date))))
), judged AS (
    SELECT table_name, column_name, raw, copies,
           raw IS NOT NULL AND CASE
               WHEN table_name = 'bronze_loans' AND column_name IN ('loan_id', 'Customer_ID') THEN false
               WHEN column_name = 'loan_start_date' THEN {{ loan_start(raw) }} IS NULL
               WHEN table_name = 'bronze_loans' THEN {{ float_amount(raw) }} IS NULL
               WHEN regexp_matches(column_name, '^fe_|(age|score|income|expense|balance|limit|ratio|rate)$')
                   THEN {{ double_value(raw) }} IS NULL
               ELSE {{ cleaned_text(raw) }} IS NULL
           END AS is_lost
    FROM (SELECT table_name, column_name, raw, count(raw) AS copies FROM cells GROUP BY ALL)
)
SELECT table_name, column_name, sum(copies)::BIGINT AS filled,
       coalesce(sum(copies) FILTER (is_lost), 0)::BIGINT AS lost,
       first(raw ORDER BY copies DESC, raw) FILTER (is_lost) AS top_lost_value
FROM judged
GROUP BY table_name, column_name

-- The first five numeric columns of each silver and gold table.
WITH cells AS (
    SELECT 'silver_loans' AS table_name, column_name, number
    FROM (SELECT COLUMNS('tenure|installment_num|loan_amt|^due_amt|paid_amt')::DOUBLE FROM {{ ref(silver_loans) }})
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'silver_clickstream', column_name, number FROM {{ ref(silver_clickstream) }}
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (fe_1, fe_2, fe_3, fe_4, fe_5))
    UNION ALL SELECT 'silver_attributes', column_name, number FROM {{ ref(silver_attributes) }}
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (age, dependant_count, bureau_score))
    UNION ALL SELECT 'silver_financials', column_name, number FROM {{ ref(silver_financials) }}
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (
        annual_income, monthly_expense, savings_balance, credit_limit, utilisation_ratio))
    UNION ALL SELECT 'gold_feature_store', column_name, number FROM {{ ref(gold_feature_store) }}
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (label, fe_1, fe_2, fe_3, fe_4))
)
SELECT table_name, column_name, count(number) AS value_count, avg(number) AS mean_value, min(number) AS min_value,
       max(number) AS max_value
FROM cells
GROUP BY table_name, column_name

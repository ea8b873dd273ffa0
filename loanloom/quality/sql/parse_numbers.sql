-- Every financial number text as a double and as an integer.
WITH spellings AS (
    SELECT column_name, raw_value, count(*) AS row_count
    FROM feature_financials
    UNPIVOT (raw_value FOR column_name IN (
        annual_income, monthly_expense, savings_balance, credit_limit, utilisation_ratio, interest_rate, total_debt))
    GROUP BY column_name, raw_value
)
SELECT column_name, raw_value, {{ double_value(raw_value) }} AS double_value,
       CASE WHEN lower(number) LIKE '%e%' THEN NULL
            WHEN split_part(number, '.', 1) IN ('', '+', '-') THEN 0
            ELSE try_cast(split_part(number, '.', 1) AS INTEGER)
       END AS int_value,
       row_count
FROM (SELECT *, {{ number_text(raw_value) }} AS number FROM spellings)

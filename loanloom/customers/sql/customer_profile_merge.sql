-- Each customer's latest attributes and financials.
SELECT *
FROM (
    SELECT DISTINCT ON (Customer_ID)
           Customer_ID, snapshot_date AS attributes_date, full_name, age, occupation, bureau_score
    FROM {{ ref(silver_attributes) }}
    ORDER BY snapshot_date DESC
)
FULL JOIN (
    SELECT DISTINCT ON (Customer_ID)
           Customer_ID, snapshot_date AS financials_date, annual_income, credit_limit, credit_mix
    FROM {{ ref(silver_financials) }}
    ORDER BY snapshot_date DESC
) USING (Customer_ID)
WHERE Customer_ID IS NOT NULL

-- The financial columns whose names mark them as numbers.
SELECT customer_id AS Customer_ID, snapshot_date, annual_income, monthly_expense, savings_balance, credit_limit,
       utilisation_ratio, interest_rate, late_payment_count
FROM feature_financials

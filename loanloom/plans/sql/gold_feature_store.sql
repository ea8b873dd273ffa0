-- Labels with all features of the same customer and month.
SELECT *, annual_income / nullif(click_sum, 0) AS income_per_click
FROM {{ ref(label_spine) }}
LEFT JOIN {{ ref(silver_clickstream) }} USING (Customer_ID, snapshot_date)
LEFT JOIN {{ ref(click_sum) }} USING (Customer_ID, snapshot_date)
LEFT JOIN {{ ref(silver_attributes) }} USING (Customer_ID, snapshot_date)
LEFT JOIN {{ ref(silver_financials) }} USING (Customer_ID, snapshot_date)

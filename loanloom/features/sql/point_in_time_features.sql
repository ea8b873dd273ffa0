-- Labels with the latest features on or before their date.
SELECT *, annual_income / nullif(click_sum, 0) AS income_per_click
FROM {{ ref(label_spine) }}
ASOF LEFT JOIN (
    SELECT *, snapshot_date AS clickstream_date
    FROM {{ all_years(silver_clickstream) }}
    JOIN {{ all_years(click_sum) }} USING (Customer_ID, snapshot_date)
) USING (Customer_ID, snapshot_date)
ASOF LEFT JOIN (
    SELECT *, snapshot_date AS attributes_date FROM {{ all_years(silver_attributes) }}
) USING (Customer_ID, snapshot_date)
ASOF LEFT JOIN (
    SELECT *, snapshot_date AS financials_date FROM {{ all_years(silver_financials) }}
) USING (Customer_ID, snapshot_date)

-- Every date spelling under the bronze and the silver rule.
SELECT raw_date, parsed_date AS bronze_date, {{ year_first_date(raw_date) }} AS silver_date, count(*) AS row_count
FROM {{ ref(feed_keys) }}
GROUP BY raw_date, parsed_date

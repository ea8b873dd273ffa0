-- Every attribute text and what cleaning makes of it.
SELECT column_name, raw_value, {{ stripped_text(raw_value) }} AS stripped, {{ cleaned_text(raw_value) }} AS cleaned,
       row_count
FROM (
    SELECT column_name, raw_value, count(*) AS row_count
    FROM feature_attributes
    UNPIVOT (raw_value FOR column_name IN (customer_id, full_name, national_ref, contact_ref, occupation, remarks))
    GROUP BY column_name, raw_value
)

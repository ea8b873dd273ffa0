-- Groups of customers connected by shared identity or contact details.
WITH RECURSIVE customers AS (
    SELECT Customer_ID, national_ref, contact_ref FROM {{ ref(silver_attributes) }} WHERE Customer_ID IS NOT NULL
), holders AS (
    SELECT DISTINCT Customer_ID, min(Customer_ID) OVER (PARTITION BY kind, detail) AS first_holder
    FROM customers UNPIVOT (detail FOR kind IN (national_ref, contact_ref))
    WHERE regexp_matches(detail, '[0-9]')
), links AS (
    SELECT Customer_ID AS one, first_holder AS other FROM holders UNION SELECT first_holder, Customer_ID FROM holders
), reached AS (
    SELECT Customer_ID, Customer_ID AS origin FROM customers
    UNION
    SELECT other, origin FROM reached JOIN links ON one = Customer_ID WHERE origin < other
)
SELECT Customer_ID, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY Customer_ID

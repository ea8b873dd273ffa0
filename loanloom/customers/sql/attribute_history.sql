-- Each customer's versions of occupation, contact and dependants.
WITH numbered AS (
    SELECT *, row_number() OVER timeline AS place, count(*) OVER (PARTITION BY Customer_ID) AS places
    FROM {{ ref(silver_attributes) }}
    WHERE Customer_ID IS NOT NULL
    WINDOW timeline AS (PARTITION BY Customer_ID ORDER BY snapshot_date)
    QUALIFY place = 1
        OR occupation IS DISTINCT FROM lag(occupation) OVER timeline
        OR contact_ref IS DISTINCT FROM lag(contact_ref) OVER timeline
        OR dependant_count IS DISTINCT FROM lag(dependant_count) OVER timeline
)
SELECT Customer_ID, (row_number() OVER versions)::INTEGER AS version_no, snapshot_date AS valid_from,
       lead(snapshot_date) OVER versions AS valid_to, occupation, contact_ref, dependant_count,
       coalesce(lead(place) OVER versions, places + 1) - place AS snapshots
FROM numbered
WINDOW versions AS (PARTITION BY Customer_ID ORDER BY snapshot_date)

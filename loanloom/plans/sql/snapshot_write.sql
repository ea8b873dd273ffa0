-- Storage gives back what was written.
SELECT * FROM {{ ref(bronze_attributes) }}

-- Expression: a date by the bronze rule.
list_transform([replace($value, CASE WHEN contains($value, '/') THEN '/' ELSE '.' END, '-')], lambda spelled:
    CASE WHEN contains(spelled, '0000') THEN NULL
         WHEN regexp_full_match(spelled, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(spelled, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(spelled, '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(spelled, '%m-%d-%Y')::DATE
    END)[1]

-- Expression: a date by the silver rule.
CASE WHEN regexp_full_match($value, '\d{4}(-\d{1,2}-|/\d{1,2}/)\d{1,2}') AND NOT starts_with($value, '0000')
     THEN try_strptime(replace($value, '/', '-'), '%Y-%m-%d')::DATE
END

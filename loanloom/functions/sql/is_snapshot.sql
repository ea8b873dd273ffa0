-- Expression: whether a date is one of the default months.
(year($value) = 2023 AND day($value) = 1)

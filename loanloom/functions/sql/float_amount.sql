-- Expression: a loan amount as a finite 32-bit float.
list_filter([try_cast({{ decimal_text(trim($value, ' ')) }} AS FLOAT)], lambda parsed: isfinite(parsed))[1]

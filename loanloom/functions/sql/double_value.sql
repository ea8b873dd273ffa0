-- Expression: a dirty number, or an integer, as a finite double.
list_filter([try_cast({{ number_text($value::VARCHAR) }} AS DOUBLE)], lambda parsed: isfinite(parsed))[1]

-- Expression: the text if it is a decimal number with optional sign and exponent, else null.
nullif(regexp_extract($value, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'), '')

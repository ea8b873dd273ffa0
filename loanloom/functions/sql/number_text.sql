-- Expression: the decimal text that is left of a dirty number.
list_transform([regexp_replace({{ cleaned_text($value) }}, '[$%, ]', '', 'g')],
    lambda bare: {{ decimal_text(bare) }})[1]

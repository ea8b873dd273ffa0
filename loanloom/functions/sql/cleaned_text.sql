-- Expression: the silver rule for text.
list_transform([{{ stripped_text($value) }}], lambda kept: {{ tidied_underscores(kept) }})[1]

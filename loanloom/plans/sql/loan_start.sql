-- Expression: a loan's start date.
list_transform(
    [regexp_extract($value, '^ *(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T] *\d{1,2}:\d.*)?)?)? *$', ['y', 'm', 'd'])],
    lambda part: try_cast(
        nullif(nullif(part.y, ''), '0000')
            || '-' || coalesce(nullif(part.m, ''), '1')
            || '-' || coalesce(nullif(part.d, ''), '1') AS DATE))[1]

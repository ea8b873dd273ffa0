-- Expression: text without invisible characters, look-alike spaces and surplus spaces.
nullif(trim(regexp_replace(
    replace(replace(replace(regexp_replace($value, '\p{C}', '', 'g'), 'Ã‚', ' '), 'Ã¯Â»Â¿', ' '), chr(160), ' '),
    ' +', ' ', 'g'), ' '), '')

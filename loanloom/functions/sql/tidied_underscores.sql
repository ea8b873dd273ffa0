-- Expression: text without repeated or outer underscores and without one final _p.
nullif(regexp_replace(trim(regexp_replace($value, '_+', '_', 'g'), '_'), '_p$', ''), '')

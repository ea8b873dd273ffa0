-- The attributes feed with only the underscore rule applied.
SELECT {{ tidied_underscores(COLUMNS(* EXCLUDE (dependant_count, bureau_score, remarks, received_at))) }},
       dependant_count,
       {{ tidied_underscores(COLUMNS('bureau_score|remarks')) }}
FROM feature_attributes

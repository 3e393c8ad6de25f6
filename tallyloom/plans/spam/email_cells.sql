SELECT email_id, feature, if(isfinite(value), value, NULL) AS value
FROM email_features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (email_id))))

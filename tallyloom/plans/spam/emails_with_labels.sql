SELECT email_id,
       CASE WHEN measured IS NULL THEN 'no_features' WHEN label IS NULL THEN 'unlabelled' ELSE 'labelled' END AS status,
       label, [nullif(value, 'nan') FOR value IN measured] AS features
FROM (SELECT email_id, list_value(*COLUMNS(* EXCLUDE (email_id))) AS measured FROM email_features)
FULL JOIN email_labels USING (email_id)

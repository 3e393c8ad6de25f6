SELECT gateway, label, gateway_score AS score FROM email_labels
WHERE gateway IS NOT NULL AND label IN (0, 1) AND isfinite(gateway_score)

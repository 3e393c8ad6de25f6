SELECT account_id, sent_at::DATE AS day, at_prompt AS route, count(*) AS n_messages FROM (${coach_lines}) GROUP BY ALL

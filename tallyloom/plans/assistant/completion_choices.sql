WITH calls AS (
    SELECT *, CASE WHEN response IS NULL THEN 'pending'
                   WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN json_array_length(body, '$.choices') > 0 THEN 'ok' ELSE 'no_choices' END AS status,
           json_extract(body, '$.choices[*]') AS choices
    FROM (${parsed_calls})
)
SELECT call_id, (place - 1)::INTEGER AS choice_no, status, body ->> '$.model' AS model,
       trim(choices[place] ->> '$.message.content', ${white_space}) AS text,
       choices[place] ->> '$.finish_reason' AS finish_reason,
       if(place = 1, (body ->> '$.usage.total_tokens')::BIGINT, NULL) AS total_tokens
FROM (SELECT *, generate_subscripts(choices, 1) AS place FROM calls WHERE status = 'ok')
UNION ALL
SELECT call_id, -1, status, NULL, NULL, NULL, NULL FROM calls WHERE status <> 'ok'

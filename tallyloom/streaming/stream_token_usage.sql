SELECT date_trunc('hour', called_at) AS hour_start,
       if(json_type(body, '$.model') = 'VARCHAR', body ->> '$.model', 'unknown') AS model, count(*) AS n_calls,
       coalesce(sum((body ->> '$.usage.total_tokens')::BIGINT), 0)::BIGINT AS total_tokens,
       count(*) FILTER (list_contains(body ->> '$.choices[*].finish_reason', 'length')) AS n_truncated
FROM (${parsed_calls}) GROUP BY ALL

WITH replies AS (
    SELECT call_id, bullets, reply, if(json_valid(reply), reply, NULL) AS value, json_extract(value, '$[*]') AS pairs,
           CASE WHEN reply IS NULL THEN 'no_reply' WHEN value IS NULL THEN 'malformed'
                WHEN json_type(value) <> 'ARRAY' THEN 'wrong_shape' WHEN len(pairs) = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM (${parsed_calls}) WHERE task = 'rewrite'
)
SELECT call_id, pair_no, status,
       if(json_type(pair, '$.original') = 'VARCHAR', pair ->> '$.original', NULL) AS original,
       if(json_type(pair, '$.improved') = 'VARCHAR', pair ->> '$.improved', NULL) AS improved,
       coalesce(list_contains(bullets, original), false) AS was_submitted, NULL AS raw
FROM (SELECT *, generate_subscripts(pairs, 1)::INTEGER AS pair_no, unnest(pairs) AS pair FROM replies WHERE status = 'ok')
UNION ALL
SELECT call_id, 0, status, NULL, NULL, false, if(status = 'empty', NULL, reply) FROM replies WHERE status <> 'ok'

WITH replies AS (
    SELECT call_id, trim(reply, ${white_space}) AS text, if(json_valid(text), text, NULL) AS value
    FROM (${parsed_calls}) WHERE task = 'sentiment_json'
), keyed AS (
    SELECT *, list_reverse(json_keys(value)) AS names, list_reverse(json_extract(value, '$.*')) AS members,
           [members[list_position(names, name)] FOR name IN ['sentiment', 'confidence', 'reason']] AS found
    FROM replies
)
SELECT call_id,
       CASE WHEN text IS NULL THEN 'no_reply' WHEN value IS NULL THEN 'malformed'
            WHEN json_type(value) <> 'OBJECT' THEN 'wrong_shape' ELSE 'ok' END AS status,
       if(json_type(found[1]) = 'VARCHAR', found[1] ->> '$', NULL) AS sentiment,
       if(json_type(found[2]) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(found[2] AS DOUBLE), NULL) AS confidence,
       if(json_type(found[3]) = 'VARCHAR', found[3] ->> '$', NULL) AS reason,
       if(status = 'ok', NULL, text) AS raw
FROM keyed

-- Every call once, with its well-formed response as body and the text of its first choice as reply.
SELECT *, if(json_type(body, '$.choices[0].message.content') = 'VARCHAR', body ->> '$.choices[0].message.content', NULL) AS reply
FROM (SELECT DISTINCT *, if(json_valid(response), response, NULL) AS body FROM model_calls)

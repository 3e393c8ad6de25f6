WITH steps AS (
    SELECT *, if(role = 'assistant', coalesce(len(tool_calls), 0), NULL) AS requests,
           count(*) FILTER (role = 'user') OVER (PARTITION BY conversation_id ORDER BY seq, message_id) AS run
    FROM (SELECT DISTINCT * FROM chat_messages WHERE app = 'analyst')
)
SELECT max(steps.message_id) FILTER (role = 'user') AS message_id, conversation_id,
       count(*) FILTER (requests > 0) AS rounds, coalesce(sum(requests), 0)::BIGINT AS n_calls,
       count(*) FILTER (role = 'tool') AS n_results,
       CASE WHEN bool_or(requests = 0) THEN 'answered' WHEN rounds >= 5 THEN 'round_limit' ELSE 'unfinished' END AS outcome,
       first(content ORDER BY seq, steps.message_id) FILTER (requests = 0) AS final_text
FROM steps WHERE run > 0 GROUP BY conversation_id, run

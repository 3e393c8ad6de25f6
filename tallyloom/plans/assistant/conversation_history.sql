WITH turns AS (
    SELECT message_id, conversation_id, role,
           (list(entry) FILTER (role = 'system') OVER (spoken ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))[:1] AS opener,
           list(entry) FILTER (role <> 'system') OVER spoken AS so_far
    FROM (SELECT DISTINCT *, {'role': role, 'content': content} AS entry FROM chat_messages)
    WINDOW spoken AS (PARTITION BY conversation_id ORDER BY seq, message_id)
)
SELECT message_id, conversation_id, len(list_concat(opener, so_far))::INTEGER AS n_messages,
       list_concat(opener, so_far) AS history
FROM turns WHERE role = 'user'

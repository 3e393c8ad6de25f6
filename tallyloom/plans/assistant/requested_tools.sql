SELECT message_id, conversation_id, seq, sent_at, (generate_subscripts(tool_calls, 1) - 1)::INTEGER AS call_no,
       unnest(tool_calls) AS request
FROM (SELECT DISTINCT * FROM chat_messages WHERE role = 'assistant')

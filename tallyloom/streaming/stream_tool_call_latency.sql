SELECT asked.message_id, call_no, asked.conversation_id, request.function.name AS tool,
       answer.message_id AS result_message_id,
       (epoch_us(answer.sent_at) - epoch_us(asked.sent_at)) // 1000 AS latency_ms, answer.message_id IS NULL AS timed_out
FROM (${requested_tools}) asked LEFT JOIN chat_messages answer
  ON answer.role = 'tool' AND answer.conversation_id = asked.conversation_id AND answer.tool_call_id = request.id
 AND answer.sent_at BETWEEN asked.sent_at AND asked.sent_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY asked.message_id, call_no ORDER BY answer.sent_at, answer.message_id) = 1

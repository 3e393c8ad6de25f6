WITH paired AS (
    SELECT asked.*, answer.message_id AS result_message_id, answer.content, request.function.arguments AS arguments
    FROM (${requested_tools}) asked LEFT JOIN chat_messages answer
      ON answer.role = 'tool' AND answer.conversation_id = asked.conversation_id AND answer.tool_call_id = request.id
     AND (answer.seq, answer.message_id) > (asked.seq, asked.message_id)
    QUALIFY row_number() OVER (PARTITION BY asked.message_id, call_no ORDER BY answer.seq, answer.message_id) = 1
)
SELECT message_id, call_no, conversation_id, request.id AS tool_call_id, request.function.name AS tool,
       coalesce(tool IN ('list_csv_files', 'load_csv', 'get_columns', 'summarize_columns', 'describe_column',
                         'plot_data', 'compute_correlation'), false) AS known_tool,
       coalesce(arguments, '') = '' OR json_type(if(json_valid(arguments), arguments, '0')) = 'OBJECT' AS arguments_ok,
       result_message_id,
       CASE WHEN result_message_id IS NULL THEN 'missing'
            WHEN starts_with(content, 'Error:')
              OR list_contains(json_keys(if(json_valid(content), content, NULL)), 'error') THEN 'error'
            ELSE 'ok' END AS outcome
FROM paired

-- Every line typed to the coach once, with the route it would take at the prompt.
SELECT DISTINCT message_id, conversation_id, account_id, seq, sent_at,
       lower(trim(coalesce(content, ''), ${white_space})) AS text,
       CASE WHEN text IN ('quit', 'exit') THEN 'exit' WHEN text = '' THEN 'blank' WHEN flagged THEN 'blocked'
            WHEN contains(text, 'bullet') OR contains(text, 'resume') THEN 'bullets'
            WHEN contains(text, 'cover letter') THEN 'cover_letter' ELSE 'chat' END AS at_prompt
FROM chat_messages WHERE app = 'coach' AND role = 'user'

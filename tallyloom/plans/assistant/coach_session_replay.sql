WITH RECURSIVE lines AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY seq, message_id) AS place FROM (${coach_lines})
), walk AS (
    SELECT message_id, conversation_id, seq, at_prompt AS route, at_prompt = 'bullets' AS collecting, place
    FROM lines WHERE place = 1
    UNION ALL
    SELECT line.message_id, line.conversation_id, line.seq,
           CASE WHEN walk.route IN ('exit', 'after_exit') THEN 'after_exit'
                WHEN walk.route = 'cover_letter' THEN 'job_title'
                WHEN walk.route = 'job_title' THEN 'background'
                WHEN NOT walk.collecting THEN at_prompt
                WHEN text = 'done' THEN 'bullets_done' WHEN text = '' THEN 'blank' ELSE 'bullet_line' END AS taken_for,
           taken_for = 'bullets' OR (walk.collecting AND taken_for <> 'bullets_done'), line.place
    FROM walk JOIN lines line ON line.conversation_id = walk.conversation_id AND line.place = walk.place + 1
)
SELECT message_id, conversation_id, seq, route FROM walk

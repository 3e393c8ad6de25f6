WITH best AS (
    SELECT question_id, document_id, file_name, count(*)::INTEGER AS score
    FROM (SELECT question_id, collection_id, unnest(${keyword_tokens}) AS token FROM kb_questions)
    JOIN (SELECT document_id, file_name, collection_id, unnest(${keyword_tokens}) AS token FROM kb_documents)
    USING (collection_id, token)
    GROUP BY question_id, document_id, file_name
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY score DESC, file_name DESC, document_id DESC) = 1
)
SELECT question_id, document_id, coalesce(file_name, 'None found') AS file_name, coalesce(score, 0) AS score
FROM kb_questions LEFT JOIN best USING (question_id)

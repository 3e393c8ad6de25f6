WITH contexts AS (
    SELECT question_id, list(${keyword_tokens} ORDER BY rank) AS supported
    FROM (${embedding_top_documents}) JOIN kb_documents USING (document_id) GROUP BY question_id
), replies AS (
    SELECT question_id, [token FOR token IN ${keyword_tokens} IF token <> ''] AS said
    FROM (SELECT question_id, logged_reply AS text FROM kb_questions WHERE logged_reply IS NOT NULL)
), asked AS (
    SELECT question_id, collection_id, [token FOR token IN ${keyword_tokens} IF token <> ''] AS wanted,
           unnest([1, 3, 5]) AS depth
    FROM kb_questions
)
SELECT question_id, collection_id, depth,
       len(list_intersect(said, coalesce(flatten(supported[:depth]), []))) / greatest(len(said), 1) AS faithfulness,
       len(list_intersect(wanted, said)) / greatest(len(wanted), 1) AS relevancy,
       faithfulness >= 0.5 AS faithful, relevancy >= 0.5 AS relevant
FROM asked JOIN replies USING (question_id) LEFT JOIN contexts USING (question_id)

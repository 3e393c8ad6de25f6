SELECT collection_id, count(*) AS n_questions, count(document_id) AS keyword_found, count(picks) AS embedding_found,
       count(picks) FILTER (document_id IS NULL) AS embedding_only,
       count(*) FILTER (picks[1] = document_id) AS same_top,
       count(*) FILTER (list_contains(picks[:3], document_id)) AS in_top_three
FROM kb_questions JOIN (${keyword_best_document}) USING (question_id)
LEFT JOIN (SELECT question_id, list(document_id ORDER BY rank) AS picks
           FROM (${embedding_top_documents}) GROUP BY question_id) USING (question_id)
GROUP BY collection_id

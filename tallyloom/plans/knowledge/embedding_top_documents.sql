WITH scores AS (
    SELECT question_id, document_id, file_name,
           list_cosine_similarity(asked.embedding::DOUBLE[], known.embedding::DOUBLE[]) AS score
    FROM (FROM kb_questions WHERE ${has_embedding}) asked
    JOIN (FROM kb_documents WHERE ${has_embedding}) known USING (collection_id)
)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, document_id)::INTEGER AS rank,
       document_id, file_name, score
FROM scores QUALIFY rank <= 5

WITH kb_documents AS (
    SELECT row_number() OVER (ORDER BY collection_id, file_name) AS document_id, collection_id, file_name, text
    FROM (${current_files}) WHERE text <> ''
)
SELECT question_id, rank, collection_id, file_name, chunk_no, score, snippet
FROM (${question_source_passages}) JOIN kb_questions USING (question_id)

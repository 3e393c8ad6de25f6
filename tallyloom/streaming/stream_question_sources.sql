SELECT question_id, collection_id, asked_at,
       CASE WHEN rank = 1 THEN 'cited'
            WHEN collection_id IN (SELECT collection_id FROM (${current_files}) WHERE trim(text, ${white_space}) <> '')
            THEN 'no_match' ELSE 'no_documents' END AS status,
       file_name, chunk_no, score, snippet
FROM (${folder_cited_passages}) JOIN kb_questions USING (question_id, collection_id)
WHERE rank <= 1

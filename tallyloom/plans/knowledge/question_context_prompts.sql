WITH gathered AS (
    SELECT question_id, list(file_name ORDER BY rank) AS names, string_agg(body, chr(10) || chr(10) ORDER BY rank) AS joined
    FROM (${embedding_top_documents})
    JOIN (SELECT document_id, trim(text, ${white_space}) AS body FROM kb_documents) USING (document_id)
    WHERE rank <= 3 AND score >= 0.65 AND body <> '' GROUP BY question_id
)
SELECT question_id, coalesce(names, []) AS source_files, coalesce(joined, '') AS context,
       concat_ws(chr(10),
                 'Answer the question using only the sources between the lines. If they do not hold the answer, say so.',
                 '-----', context, '-----', concat('Question: ', trim(text, ${white_space})), 'Answer:') AS prompt
FROM kb_questions LEFT JOIN gathered USING (question_id)

WITH weights AS MATERIALIZED (${passage_weights}), asked AS (
    SELECT question_id, collection_id, term,
           count(*) * idf / sqrt(sum(pow(count(*) * idf, 2)) OVER (PARTITION BY question_id)) AS emphasis
    FROM (SELECT question_id, collection_id, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS term FROM kb_questions)
    JOIN (SELECT DISTINCT collection_id, term, idf FROM weights) USING (collection_id, term)
    GROUP BY question_id, collection_id, term, idf
), best AS (
    SELECT question_id, document_id, chunk_no, sum(emphasis * weight) AS score, row_number() OVER (
        PARTITION BY question_id ORDER BY round(score, 9) DESC, document_id, chunk_no) AS place
    FROM asked JOIN weights USING (collection_id, term)
    GROUP BY question_id, document_id, chunk_no QUALIFY place <= 3
)
SELECT question_id, coalesce(place, 0)::INTEGER AS rank, document_id, file_name, chunk_no, score,
       left(passages.text, 200) AS snippet
FROM kb_questions LEFT JOIN best USING (question_id)
LEFT JOIN (${document_chunks}) passages USING (document_id, chunk_no)

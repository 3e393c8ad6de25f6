WITH split AS (SELECT *, regexp_extract_all(text, '[^' || ${white_space} || ']+') AS words FROM kb_documents)
SELECT document_id, (start // 80)::INTEGER AS chunk_no, collection_id, file_name, start::INTEGER AS first_word,
       len(words[start + 1:start + 100])::INTEGER AS n_words,
       array_to_string(words[start + 1:start + 100], ' ') AS text
FROM (SELECT *, unnest(range(0, len(words), 80)) AS start FROM split)
WHERE start = 0 OR start + 20 < len(words)

WITH passages AS (SELECT *, count(*) OVER (PARTITION BY collection_id) AS n FROM (${document_chunks})), counted AS (
    SELECT document_id, chunk_no, term, collection_id, count(*)::INTEGER AS term_count,
           count(*) OVER (PARTITION BY collection_id, term) AS df, 1 + ln((1 + n) / (1 + df)) AS idf
    FROM (SELECT *, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS term FROM passages)
    GROUP BY document_id, chunk_no, term, collection_id, n
)
SELECT *, term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY document_id, chunk_no)) AS weight
FROM counted

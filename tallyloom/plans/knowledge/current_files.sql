FROM kb_documents
QUALIFY row_number() OVER (PARTITION BY collection_id, file_name ORDER BY modified_at DESC, document_id DESC) = 1

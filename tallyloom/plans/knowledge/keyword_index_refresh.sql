SELECT collection_id, file_name, unnest(${keyword_tokens}) AS token, document_id FROM (${current_files})

SELECT collection_id, file_name, text, length(text) AS n_chars, strlen(text) AS n_bytes,
       replace(left(trim(text, ${white_space}), 200), chr(10), ' ') AS snippet
FROM (${current_files}) WHERE text <> ''

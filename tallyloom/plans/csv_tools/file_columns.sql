WITH chosen AS (
    SELECT file_id, content, if(contains(split_part(content, chr(10), 1), ';'), ';', ',') AS separator
    FROM csv_files WHERE file_name ILIKE '%.csv'
), fields AS (
    SELECT *, [cell FOR cell IN [trim(record[position], ${white_space}) FOR record IN records]
               IF cell NOT IN ('', 'n/a', 'nan')] AS filled,
           '[+-]?[0-9]+(' || if(separator = ';', '[.,]', '\.') || '[0-9]+)?' AS decimal_pattern
    FROM (SELECT *, generate_subscripts(names, 1)::INTEGER AS position FROM (${delimited_files}))
)
SELECT file_id, position, names[position] AS column_name,
       CASE WHEN len(filled) = 0 THEN 'empty'
            WHEN list_bool_and([regexp_full_match(cell, '[+-]?[0-9]+') FOR cell IN filled]) THEN 'bigint'
            WHEN list_bool_and([regexp_full_match(cell, decimal_pattern) FOR cell IN filled]) THEN 'double'
            ELSE 'string' END AS inferred_type,
       len(records) AS n_rows, len(names)::INTEGER AS n_columns, len(records) - len(filled) AS n_missing, filled
FROM fields

-- The relation chosen (content, separator, ...) with each file's header names and its accepted records.
SELECT * EXCLUDE (content, split_lines, one_field),
       split_lines[1] AS names,
       [fields FOR fields IN split_lines[2:] IF len(fields) = len(split_lines[1])] AS records
FROM (
    SELECT *, list_transform(
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
        lambda line, number: CASE
            WHEN (line <> '' OR number = 1) AND regexp_full_match(line || separator, '(' || one_field || ')+')
            THEN [if(cell[1] = '"', replace(cell[2:-3], '""', '"'), cell[:-2])
                  FOR cell IN regexp_extract_all(line || separator, one_field)]
        END) AS split_lines
    FROM (SELECT *, '(?:"(?:[^"]|"")*"|[^"' || separator || ']*)' || separator AS one_field
          FROM chosen WHERE content <> ''))

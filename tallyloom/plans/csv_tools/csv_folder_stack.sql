WITH chosen AS (
    SELECT *, if(contains(split_part(content, chr(10), 1), ';'), ';', ',') AS separator
    FROM csv_files WHERE file_name ILIKE '%.csv'
    QUALIFY row_number() OVER (PARTITION BY workspace_id, folder, file_name ORDER BY delivered_at DESC, file_id DESC) = 1
), files AS (
    SELECT workspace_id, folder, file_name, records, regexp_replace(file_name, '[^0-9]', '', 'g') AS digits,
           [CASE name WHEN 'ladder_score' THEN 'happiness_score' WHEN 'logged_gdp_per_capita' THEN 'gdp_per_capita'
                      WHEN 'country_name' THEN 'country' WHEN 'region' THEN 'regional_indicator' ELSE name END
            FOR name IN [replace(lower(trim(field, ${white_space})), ' ', '_') FOR field IN names]] AS header
    FROM (${delimited_files})
), folders AS (
    SELECT workspace_id, folder, flatten(list(header ORDER BY file_name)) AS seen FROM files GROUP BY ALL
), lines AS (
    SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS line_no,
           list_filter(seen, lambda name, place: list_position(seen, name) = place) AS column_names
    FROM files JOIN folders USING (workspace_id, folder)
), aligned AS (
    SELECT *, [list_filter(record, lambda cell, place: header[place] = name AND cell <> '')[1] FOR name IN column_names] AS cells
    FROM lines
)
SELECT workspace_id, folder,
       row_number() OVER (PARTITION BY workspace_id, folder ORDER BY file_name, line_no) - 1 AS row_no,
       file_name, if(digits = '', 2020, try_cast(digits AS INTEGER)) AS file_year, column_names, cells,
       [if(regexp_full_match(cell, '[+-]?[0-9]+([.,][0-9]+)?'), try_cast(replace(cell, ',', '.') AS DOUBLE), NULL)
        FOR cell IN [trim(padded, ${white_space}) FOR padded IN cells]] AS numbers
FROM aligned

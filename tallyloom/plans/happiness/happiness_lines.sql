-- The typed lines of the relation chosen.
WITH named AS (
    SELECT * REPLACE ([
        coalesce(MAP {'ladder_score': 'happiness_score', 'logged_gdp_per_capita': 'gdp_per_capita',
                      'country_name': 'country', 'region': region_header}[name], name)
        FOR name IN [replace(lower(trim(header, ${white_space})), ' ', '_') FOR header IN names]] AS names)
    FROM (${delimited_files})
), cells AS (
    SELECT *, [list_filter(record, lambda cell, place: names[place] = wanted AND cell <> '')[1]
               FOR wanted IN ['country', 'regional_indicator', 'year', 'ranking', 'happiness_score', 'gdp_per_capita',
                              'social_support', 'life_expectancy', 'freedom', 'generosity', 'corruption']] AS texts
    FROM (SELECT * EXCLUDE (records), unnest(records) AS record FROM named)
), typed AS (
    SELECT *, [trim(cell, ${white_space}) FOR cell IN texts] AS bare,
           [if(regexp_full_match(cell, '[+-]?[0-9]+'), try_cast(cell AS INTEGER), NULL) FOR cell IN bare] AS wholes,
           [if(regexp_full_match(cell, '[+-]?[0-9]+([.,][0-9]+)?'), try_cast(replace(cell, ',', '.') AS DOUBLE), NULL)
            FOR cell IN bare] AS numbers
    FROM cells
)
SELECT file_id, workspace_id, folder, file_name, texts[1] AS country, texts[2] AS regional_indicator,
       wholes[3] AS own_year, wholes[4] AS ranking, numbers[5] AS happiness_score, numbers[6] AS gdp_per_capita,
       numbers[7] AS social_support, numbers[8] AS life_expectancy, numbers[9] AS freedom,
       numbers[10] AS generosity, numbers[11] AS corruption
FROM typed

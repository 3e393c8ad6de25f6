WITH chosen AS (
    SELECT *, if(folder = 'yearly', ';', ',') AS separator, 'regional_indicator' AS region_header
    FROM csv_files
    WINDOW workspace AS (PARTITION BY workspace_id)
    QUALIFY CASE
        WHEN bool_or(folder = 'outputs' AND file_name = 'merged_happiness.csv') OVER workspace
            THEN folder = 'outputs' AND file_name = 'merged_happiness.csv'
        WHEN bool_or(folder = 'yearly') OVER workspace THEN folder = 'yearly' AND file_name ILIKE '%.csv'
        ELSE folder = 'resources' AND file_name ILIKE '%happiness%.csv'
    END
)
SELECT workspace_id, if(folder = 'outputs', 'merged', folder) AS source, file_id,
       coalesce(own_year, CASE
           WHEN folder = 'outputs' THEN NULL
           WHEN NOT regexp_matches(file_name, '[0-9]') THEN 2020
           ELSE try_cast(regexp_replace(file_name, '[^0-9]', '', 'g') AS INTEGER)
       END) AS year,
       country, regional_indicator, happiness_score, gdp_per_capita, social_support
FROM (${happiness_lines})

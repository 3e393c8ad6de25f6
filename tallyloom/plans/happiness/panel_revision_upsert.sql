SELECT country, year, row_id, published_at, regional_indicator, ranking,
       list_filter([COLUMNS('score|gdp|support|life|freedom|generosity|corruption')], lambda x: NOT isnan(x))[1]
FROM (SELECT * REPLACE (trim(country, ${white_space}) AS country) FROM happiness_panel)
WHERE country <> '' AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY published_at DESC, row_id DESC) = 1

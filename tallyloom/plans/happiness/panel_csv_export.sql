SELECT row_id, nullif(country, '') AS country, nullif(regional_indicator, '') AS regional_indicator, year, ranking,
       list_filter([COLUMNS('score|gdp|support|life|freedom|generosity|corruption')], lambda x: NOT isnan(x))[1]
FROM happiness_panel

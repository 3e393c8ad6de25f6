SELECT row_id, trim(country, ${white_space}) AS country_clean,
       upper(country_clean) AS country_upper, lower(country_clean) AS country_lower,
       if(regional_indicator = 'Velmoria', 'Inner Velmoria', regional_indicator) AS region
FROM happiness_panel

SELECT measure, year, row_number() OVER (PARTITION BY measure, year ORDER BY value DESC, row_id)::INTEGER AS rank,
       row_id, country, value
FROM happiness_panel UNPIVOT (value FOR measure IN (happiness_score, social_support))
WHERE year IS NOT NULL AND isfinite(value)
QUALIFY rank <= if(measure = 'happiness_score', 5, 3)

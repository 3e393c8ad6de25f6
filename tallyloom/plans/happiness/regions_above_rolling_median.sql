SELECT year, regional_indicator, rolling_median,
       count(DISTINCT country) FILTER (happiness_score > rolling_median) AS n_countries
FROM (SELECT *, median(happiness_score) OVER (ORDER BY year RANGE 2 PRECEDING) AS rolling_median
      FROM happiness_panel WHERE year IS NOT NULL AND isfinite(happiness_score))
WHERE regional_indicator IS NOT NULL
GROUP BY ALL HAVING n_countries > 3

SELECT 'line' AS chart, row_id, (row_number() OVER (ORDER BY row_id) - 1)::DOUBLE AS x,
       if(isfinite(happiness_score), happiness_score, NULL) AS y
FROM happiness_panel
UNION ALL
SELECT 'scatter', row_id, gdp_per_capita, happiness_score
FROM happiness_panel WHERE isfinite(gdp_per_capita) AND isfinite(happiness_score)

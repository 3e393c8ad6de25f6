WITH observations AS (
    SELECT location_id, day AS forecast_date, measure, observed FROM (${weather_archive_merge})
    UNPIVOT (observed FOR measure IN (temperature_2m_max, temperature_2m_min, precipitation_sum, wind_speed_10m_max))
)
SELECT (forecast_date - issued_at::DATE)::INTEGER AS lead_days, measure, count(*) AS n,
       sqrt(avg(pow(value - observed, 2))) AS rmse,
       if(min(observed) < max(observed), 1 - rmse * rmse / var_pop(observed), NULL) AS r2,
       count(*) FILTER (value < observed) AS n_under, count(*) FILTER (value > observed) AS n_over
FROM (SELECT DISTINCT * FROM (${forecast_cells})) JOIN observations USING (location_id, forecast_date, measure)
WHERE value IS NOT NULL GROUP BY lead_days, measure

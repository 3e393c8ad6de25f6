SELECT forecast_id, location_id, forecast_date, issued_at, measure, if(isfinite(value), value, NULL) AS value
FROM weather_forecasts UNPIVOT INCLUDE NULLS (
    value FOR measure IN (temperature_2m_max, temperature_2m_min, precipitation_sum, wind_speed_10m_max))

SELECT DISTINCT forecast_id, location_id, forecast_date,
       if(temperature_2m_max BETWEEN 7 AND 26 AND temperature_2m_min >= 0 AND precipitation_sum < 3
          AND wind_speed_10m_max < 30 AND isfinite(temperature_2m_min + precipitation_sum + wind_speed_10m_max),
          1, 0) AS good_for_running,
       if(isfinite(temperature_2m_max), temperature_2m_max * 9 / 5 + 32, NULL) AS max_fahrenheit,
       strftime(issued_at, '%Y-%m-%d %H:%M:%S') AS issued_text
FROM weather_forecasts

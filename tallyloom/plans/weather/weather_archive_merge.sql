SELECT location_id, day, payload_id, fetched_at,
       temperature_2m_max, temperature_2m_min, precipitation_sum, wind_speed_10m_max
FROM (${weather_readings})
QUALIFY row_number() OVER (PARTITION BY location_id, day ORDER BY fetched_at DESC, payload_id DESC, position DESC) = 1

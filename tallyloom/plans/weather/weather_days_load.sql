SELECT * EXCLUDE (fetched_at) FROM (${weather_readings})

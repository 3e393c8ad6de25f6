WITH replies AS MATERIALIZED (FROM weather_payloads WHERE http_status = 200 AND json_valid(body)),
series AS (
    SELECT *, json_extract(body, ['$.daily.time', '$.daily.temperature_2m_max', '$.daily.temperature_2m_min',
                                  '$.daily.precipitation_sum', '$.daily.wind_speed_10m_max']) AS arrays
    FROM replies
), positions AS (
    SELECT *, unnest(range(json_array_length(arrays[1])::BIGINT)) AS position FROM series
    WHERE len([1 FOR part IN arrays
               IF json_type(part) = 'ARRAY' AND json_array_length(part) = json_array_length(arrays[1])]) = 5
), readings AS (
    SELECT *, json_extract_string(arrays[1], position) AS written,
           [if(json_type(leaf) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(leaf AS DOUBLE), NULL)
            FOR leaf IN json_extract(body, ['$.latitude', '$.longitude'])
                        || [json_extract(part, position) FOR part IN arrays[2:]]] AS numbers
    FROM positions
)
SELECT payload_id, position::INTEGER AS position, location_id, city, numbers[1] AS latitude, numbers[2] AS longitude,
       try_cast(written AS DATE) AS day, numbers[3] AS temperature_2m_max, numbers[4] AS temperature_2m_min,
       numbers[5] AS precipitation_sum, numbers[6] AS wind_speed_10m_max, fetched_at
FROM readings WHERE regexp_full_match(written, '\d{4}-\d\d-\d\d') AND day IS NOT NULL

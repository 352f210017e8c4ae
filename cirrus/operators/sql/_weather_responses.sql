-- Landed weather API responses: distinct rows, strict body checks, acceptance and observation fields.
resp_raw AS (SELECT DISTINCT * FROM api_responses),
resp_json AS (SELECT *, TRY_CAST(body AS JSON) AS js FROM resp_raw),
resp_checked AS (
  SELECT *,
    coalesce(json_type(js) = 'OBJECT', false)
    AND coalesce(json_type(js, '$.current') IN ('OBJECT', 'NULL'), true)
    AND coalesce(json_type(js, '$.hourly') IN ('OBJECT', 'NULL'), true)
    AND (coalesce(json_type(js, '$.current.time') IN ('VARCHAR', 'NULL'), true))
    AND (coalesce(json_type(js, '$.current.temperature_2m') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(js, '$.current.temperature_2m') = 'NULL', true))
    AND (coalesce((json_type(js, '$.current.relative_humidity_2m') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(js, '$.current.relative_humidity_2m')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647) OR json_type(js, '$.current.relative_humidity_2m') = 'NULL', true))
    AND (coalesce(json_type(js, '$.current.surface_pressure') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(js, '$.current.surface_pressure') = 'NULL', true))
    AND (coalesce(json_type(js, '$.current.wind_speed_10m') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(js, '$.current.wind_speed_10m') = 'NULL', true))
    AND (coalesce(json_type(js, '$.current.precipitation') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(js, '$.current.precipitation') = 'NULL', true))
    AND (coalesce((json_type(js, '$.current.weather_code') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(js, '$.current.weather_code')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647) OR json_type(js, '$.current.weather_code') = 'NULL', true))
    AND (coalesce(json_type(js, '$.hourly.time') = 'NULL', true) OR (json_type(js, '$.hourly.time') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(js, '$.hourly.time[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)))
    AND (coalesce(json_type(js, '$.hourly.temperature_2m') = 'NULL', true) OR (json_type(js, '$.hourly.temperature_2m') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(js, '$.hourly.temperature_2m[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), true)))
    AND (coalesce(json_type(js, '$.hourly.relative_humidity_2m') = 'NULL', true) OR (json_type(js, '$.hourly.relative_humidity_2m') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(js, '$.hourly.relative_humidity_2m[*]'), lambda x: (json_type(x) = 'NULL' OR (json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(x::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647)))), true)))
    AND (coalesce(json_type(js, '$.hourly.surface_pressure') = 'NULL', true) OR (json_type(js, '$.hourly.surface_pressure') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(js, '$.hourly.surface_pressure[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), true)))
    AND (coalesce(json_type(js, '$.hourly.wind_speed_10m') = 'NULL', true) OR (json_type(js, '$.hourly.wind_speed_10m') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(js, '$.hourly.wind_speed_10m[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), true)))
    AND (coalesce(json_type(js, '$.hourly.precipitation') = 'NULL', true) OR (json_type(js, '$.hourly.precipitation') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(js, '$.hourly.precipitation[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))), true)))
    AND (coalesce(json_type(js, '$.hourly.weather_code') = 'NULL', true) OR (json_type(js, '$.hourly.weather_code') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(js, '$.hourly.weather_code[*]'), lambda x: (json_type(x) = 'NULL' OR (json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(x::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647)))), true))) AS decoded
  FROM resp_json),
resp_parsed AS (
  SELECT *, CASE WHEN status <> 200 THEN 'status' WHEN NOT decoded THEN 'decode'
                 WHEN coalesce(json_array_length(js, '$.hourly.time'), 0) < 2
                      OR coalesce(json_type(js, '$.hourly.time') <> 'ARRAY', true) THEN 'hourly' END AS reason
  FROM resp_checked),
labels(code, label) AS (VALUES (0,'Clear'),(1,'Mainly clear'),(2,'Partly cloudy'),(3,'Overcast'),(45,'Foggy'),(48,'Rime fog'),
  (51,'Light drizzle'),(53,'Moderate drizzle'),(55,'Dense drizzle'),(61,'Light rain'),(63,'Moderate rain'),(65,'Heavy rain'),
  (71,'Light snow'),(73,'Moderate snow'),(75,'Heavy snow'),(77,'Snow grains'),(80,'Light rain showers'),(81,'Moderate rain showers'),
  (82,'Violent rain showers'),(85,'Light snow showers'),(86,'Heavy snow showers'),(95,'Thunderstorm'),
  (96,'Thunderstorm with slight hail'),(99,'Thunderstorm with heavy hail')),
resp_events AS (
  SELECT poll_id, city, state, fetched_at::TIMESTAMP AS fetched_at, js,
    'evt-' || (epoch_us(fetched_at::TIMESTAMP) * 1000)::VARCHAR || '-' || city || '-' || state AS event_id,
    coalesce(json_extract(js, '$.current.temperature_2m')::DOUBLE, 0) AS temperature_f,
    coalesce(json_extract(js, '$.current.relative_humidity_2m')::INTEGER, 0) AS humidity,
    coalesce(json_extract(js, '$.current.surface_pressure')::DOUBLE, 0) AS pressure_hpa,
    coalesce(json_extract(js, '$.current.wind_speed_10m')::DOUBLE, 0) AS wind_speed_mph,
    coalesce(json_extract(js, '$.current.precipitation')::DOUBLE, 0) AS precipitation_inch,
    coalesce(json_extract(js, '$.current.weather_code')::INTEGER, 0) AS weather_code,
    coalesce(CASE WHEN regexp_matches(json_extract_string(js, '$.current.time'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$')
                  THEN TRY_STRPTIME(json_extract_string(js, '$.current.time'), '%Y-%m-%dT%H:%M') END,
             fetched_at::TIMESTAMP) AS recorded_at
  FROM resp_parsed WHERE reason IS NULL)
